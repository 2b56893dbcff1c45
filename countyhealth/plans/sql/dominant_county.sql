-- Per padded ZIP, the line with the largest residential share; nulls/NaN last, ties to the lowest line.
WITH cw AS (
  SELECT line_no,
         CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         CASE WHEN isnan(res_ratio) THEN NULL ELSE res_ratio END AS res_ratio
  FROM zip_county
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM cw
)
SELECT zip, county, res_ratio, line_no FROM ranked WHERE rn = 1
