-- Year token of each listed indicator file and whether its name is a release name.
SELECT file_name, split_part(file_name, '_', 2) AS year,
       regexp_matches(file_name, '^SVI_[^/]*_US_county\.csv$') AS release
FROM svi_files
