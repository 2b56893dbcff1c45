-- Per padded ZIP: lines, repeated lines, lines missing a residential share, share sums over first copies.
WITH cw AS (
  SELECT line_no,
         CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         res_ratio, bus_ratio, oth_ratio, tot_ratio
  FROM zip_county
), marked AS (
  SELECT *, row_number() OVER (
    PARTITION BY zip, county, CAST(res_ratio AS VARCHAR), CAST(bus_ratio AS VARCHAR),
                 CAST(oth_ratio AS VARCHAR), CAST(tot_ratio AS VARCHAR)
    ORDER BY line_no) > 1 AS copy
  FROM cw
)
SELECT zip, count(*) AS lines,
       count(*) FILTER (WHERE copy) AS repeated,
       count(*) FILTER (WHERE res_ratio IS NULL OR isnan(res_ratio)) AS missing_res,
       sum(res_ratio) FILTER (WHERE NOT copy AND res_ratio IS NOT NULL AND NOT isnan(res_ratio)) AS res_sum,
       sum(tot_ratio) FILTER (WHERE NOT copy AND tot_ratio IS NOT NULL AND NOT isnan(tot_ratio)) AS tot_sum
FROM marked GROUP BY zip
