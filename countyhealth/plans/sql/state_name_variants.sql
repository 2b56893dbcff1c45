-- Per (st_abbr, state text) over release lines: distinct release years and lines.
SELECT r.st_abbr, r.state, count(DISTINCT split_part(r.file_name, '_', 2)) AS years, count(*) AS lines
FROM svi_rows r JOIN svi_files f USING (file_name)
WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
GROUP BY r.st_abbr, r.state
