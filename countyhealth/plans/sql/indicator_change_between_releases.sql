-- Change of each county's rates between consecutive release years.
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
), years AS (
  SELECT DISTINCT split_part(file_name, '_', 2) AS y FROM svi_files WHERE regexp_matches(file_name, '^SVI_[^/]*_US_county\.csv$')
), pairs AS (
  SELECT y AS from_year, lead(y) OVER (ORDER BY TRY_CAST(y AS BIGINT), y) AS to_year FROM years
), v AS (
  SELECT FIPS_Code, Year, CASE WHEN pov <> -999 THEN pov END AS p, CASE WHEN unemp <> -999 THEN unemp END AS u,
         CASE WHEN nohs <> -999 THEN nohs END AS n FROM firsts
)
SELECT a.FIPS_Code, pr.from_year, pr.to_year, b.p - a.p AS poverty_change, b.u - a.u AS unemployment_change,
       b.n - a.n AS no_diploma_change
FROM pairs pr JOIN v a ON a.Year = pr.from_year JOIN v b ON b.Year = pr.to_year AND b.FIPS_Code = a.FIPS_Code
WHERE pr.to_year IS NOT NULL
