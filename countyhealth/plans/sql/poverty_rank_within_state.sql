-- Counties ranked by poverty rate within state code and release year, on each county's first line.
WITH l AS (
  SELECT r.line_no, split_part(r.file_name, '_', 2) AS year,
         replace(CASE WHEN list_contains(f.header, 'FIPS') THEN r.fips WHEN list_contains(f.header, 'STCNTY') THEN r.stcnty END, '.0', '') AS code,
         TRY_CAST(CASE WHEN list_contains(f.header, 'EP_POV150') THEN r.ep_pov150 WHEN list_contains(f.header, 'EP_POV') THEN r.ep_pov END AS DOUBLE) AS poverty
  FROM svi_rows r JOIN svi_files f USING (file_name)
  WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
), firsts AS (
  SELECT CASE WHEN length(code) >= 5 THEN code ELSE lpad(code, 5, '0') END AS FIPS_Code, year AS Year,
         arg_min_null(poverty, line_no) AS poverty
  FROM l GROUP BY 1, 2
), valid AS (
  SELECT *, substr(FIPS_Code, 1, 2) AS state_code FROM firsts WHERE poverty IS NOT NULL AND poverty <> -999
)
SELECT FIPS_Code, Year, state_code, poverty,
       CAST(rank() OVER w AS INTEGER) AS rank, percent_rank() OVER w AS percentile
FROM valid WINDOW w AS (PARTITION BY Year, state_code ORDER BY poverty DESC)
