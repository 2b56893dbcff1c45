-- Raw county code of each release line and its repaired five-character form.
WITH l AS (
  SELECT r.file_name, r.line_no,
         CASE WHEN list_contains(f.header, 'FIPS') THEN r.fips WHEN list_contains(f.header, 'STCNTY') THEN r.stcnty END AS raw
  FROM svi_rows r JOIN svi_files f USING (file_name)
  WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
)
SELECT file_name, line_no, raw,
       CASE WHEN length(replace(raw, '.0', '')) >= 5 THEN replace(raw, '.0', '')
            ELSE lpad(replace(raw, '.0', ''), 5, '0') END AS code
FROM l
