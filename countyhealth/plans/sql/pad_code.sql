-- Crosswalk codes padded to five characters, longer values untouched.
SELECT line_no,
       CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
       CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county
FROM zip_county
