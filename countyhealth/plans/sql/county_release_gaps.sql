-- Counties absent from a release year while present in another.
WITH l AS (
  SELECT split_part(r.file_name, '_', 2) AS year,
         replace(CASE WHEN list_contains(f.header, 'FIPS') THEN r.fips ELSE r.stcnty END, '.0', '') AS code
  FROM svi_rows r JOIN svi_files f USING (file_name)
  WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
), p AS (
  SELECT DISTINCT CASE WHEN length(code) >= 5 THEN code ELSE lpad(code, 5, '0') END AS FIPS_Code, year
  FROM l WHERE code IS NOT NULL
), years AS (
  SELECT DISTINCT split_part(file_name, '_', 2) AS year FROM svi_files
  WHERE regexp_matches(file_name, '^SVI_[^/]*_US_county\.csv$')
), counties AS (
  SELECT FIPS_Code, count(*) AS releases_present FROM p GROUP BY FIPS_Code
)
SELECT c.FIPS_Code, y.year AS missing_year, c.releases_present
FROM counties c, years y
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.FIPS_Code = c.FIPS_Code AND p.year = y.year)
