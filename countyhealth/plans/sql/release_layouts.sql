-- Header name feeding each panel field, per release file.
SELECT file_name,
       CASE WHEN list_contains(header, 'FIPS') THEN 'FIPS' WHEN list_contains(header, 'STCNTY') THEN 'STCNTY' END AS fips_from,
       CASE WHEN list_contains(header, 'STATE') THEN 'STATE' END AS state_from,
       CASE WHEN list_contains(header, 'COUNTY') THEN 'COUNTY' END AS county_from,
       CASE WHEN list_contains(header, 'EP_POV150') THEN 'EP_POV150' WHEN list_contains(header, 'EP_POV') THEN 'EP_POV' END AS poverty_from,
       CASE WHEN list_contains(header, 'EP_UNEMP') THEN 'EP_UNEMP' END AS unemp_from,
       CASE WHEN list_contains(header, 'EP_NOHSDP') THEN 'EP_NOHSDP' END AS nohs_from,
       CAST(len(header) AS BIGINT) AS columns
FROM svi_files
WHERE regexp_matches(file_name, '^SVI_[^/]*_US_county\.csv$')
