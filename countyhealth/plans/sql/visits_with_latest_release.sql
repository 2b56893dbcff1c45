-- Visits per county and visit year with the latest release of the county by then, or its first one.
WITH listed AS (
  SELECT path, sender, received_at, body FROM bundle_files
  WHERE starts_with(path, 'fhir/') AND ends_with(path, '.json') AND strpos(substr(path, 6), '/') = 0
), latest AS (
  SELECT path, arg_max(body, received_at) AS body FROM listed GROUP BY path
), docs AS (
  SELECT path, CAST(body AS JSON) AS doc FROM latest
  WHERE json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
), arrays AS (
  SELECT path, CAST(json_extract(doc, '$.entry') AS JSON[]) AS arr FROM docs WHERE json_type(doc, '$.entry') = 'ARRAY'
), entries AS (
  SELECT path, arr, generate_subscripts(arr, 1) AS i FROM arrays
), resources AS (
  SELECT path, i - 1 AS position, json_extract(arr[i], '$.resource') AS r,
         json_extract_string(arr[i], '$.resource.resourceType') AS rt
  FROM entries
), first_patients AS (
  SELECT path, arg_min(r, position) AS p FROM resources WHERE rt = 'Patient' GROUP BY path
), usable AS (
  SELECT path, p, json_extract_string(p, '$.id') AS pid FROM first_patients
  WHERE json_extract_string(p, '$.id') IS NOT NULL AND json_extract_string(p, '$.id') <> ''
), visits AS (
  SELECT u.path, x.position, u.pid AS Patient_ID,
         CASE WHEN length(json_extract_string(x.r, '$.period.start')) >= 4
              THEN substr(json_extract_string(x.r, '$.period.start'), 1, 4) ELSE 'Unknown' END AS Year,
         CASE WHEN json_type(u.p, '$.address[0].city') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].city') END AS City,
         CASE WHEN json_type(u.p, '$.address[0].state') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].state') END AS State,
         CASE WHEN json_type(u.p, '$.address[0].postalCode') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].postalCode') END AS ZipCode,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].code') IS NULL THEN 'No Code'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].code') END AS ER_Reason_Code,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].display') IS NULL THEN 'Unknown Reason'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].display') END AS ER_Reason_Text
  FROM usable u JOIN resources x ON x.path = u.path
  WHERE x.rt = 'Encounter' AND json_extract_string(x.r, '$.class.code') = 'EMER'
), cw AS (
  SELECT line_no,
         CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         CASE WHEN isnan(res_ratio) THEN NULL ELSE res_ratio END AS res_ratio
  FROM zip_county
), dominant AS (
  SELECT zip, county FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM cw
  ) WHERE rn = 1
), panel_src AS (
  SELECT r.*, f.header, split_part(r.file_name, '_', 2) AS yr FROM svi_rows r JOIN svi_files f USING (file_name)
  WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
), panel_lines AS (
  SELECT file_name, line_no, yr AS Year,
         CASE WHEN length(replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', '')) >= 5 THEN replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', '') ELSE lpad(replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', ''), 5, '0') END AS FIPS_Code,
         CASE WHEN list_contains(header, 'STATE') THEN state END AS State,
         CASE WHEN list_contains(header, 'COUNTY') THEN county END AS County,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_POV150') THEN ep_pov150 WHEN list_contains(header, 'EP_POV') THEN ep_pov END AS DOUBLE) AS Poverty_Percentage,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_UNEMP') THEN ep_unemp END AS DOUBLE) AS Unemployment_Percentage,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_NOHSDP') THEN ep_nohsdp END AS DOUBLE) AS No_High_School_Diploma_Percentage,
         TRY_CAST(e_totpop AS DOUBLE) AS population
  FROM panel_src
), releases AS (
  SELECT FIPS_Code, TRY_CAST(Year AS BIGINT) AS number, Year AS Release_Year, Poverty_Percentage, Unemployment_Percentage,
         No_High_School_Diploma_Percentage
  FROM panel_lines WHERE FIPS_Code IS NOT NULL AND TRY_CAST(Year AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY FIPS_Code, Year ORDER BY line_no, file_name) = 1
), counted AS (
  SELECT d.county AS FIPS_Code, v.Year, TRY_CAST(v.Year AS BIGINT) AS number, count(*) AS visits
  FROM visits v JOIN dominant d ON d.zip = CASE WHEN length(v.ZipCode) >= 5 THEN v.ZipCode ELSE lpad(v.ZipCode, 5, '0') END
  WHERE TRY_CAST(v.Year AS BIGINT) IS NOT NULL GROUP BY ALL
), started AS (
  SELECT c.*, greatest(c.number, (SELECT min(number) FROM releases r WHERE r.FIPS_Code = c.FIPS_Code)) AS asof FROM counted c
)
SELECT s.FIPS_Code, s.Year, s.visits, r.Release_Year, r.Poverty_Percentage, r.Unemployment_Percentage, r.No_High_School_Diploma_Percentage
FROM started s ASOF LEFT JOIN releases r ON s.FIPS_Code = r.FIPS_Code AND s.asof >= r.number
