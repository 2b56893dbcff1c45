-- Per padded ZIP, the county of its first line in file order.
WITH cw AS (
  SELECT line_no,
         CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county
  FROM zip_county
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY line_no) AS rn FROM cw
)
SELECT zip, county, line_no FROM ranked WHERE rn = 1
