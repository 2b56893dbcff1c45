-- County codes with more than one line in a release file.
WITH base AS (SELECT 1), panel_src AS (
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
), firsts AS (
  SELECT FIPS_Code, Year, arg_min_null(Poverty_Percentage, line_no) AS pov,
         arg_min_null(Unemployment_Percentage, line_no) AS unemp,
         arg_min_null(No_High_School_Diploma_Percentage, line_no) AS nohs,
         arg_min_null(population, line_no) AS population
  FROM panel_lines GROUP BY FIPS_Code, Year
), keyed AS (
  SELECT s.file_name, l.FIPS_Code, s.*  EXCLUDE (file_name, line_no, header, yr)
  FROM panel_src s JOIN panel_lines l ON l.file_name = s.file_name AND l.line_no = s.line_no
)
SELECT file_name, FIPS_Code, count(*) AS lines,
       count(DISTINCT to_json(struct_pack(st, state, st_abbr, stcnty, fips, county, location, e_totpop, ep_pov, ep_pov150, ep_unemp, ep_nohsdp, rpl_themes))) = 1 AS identical
FROM keyed GROUP BY file_name, FIPS_Code HAVING count(*) > 1
