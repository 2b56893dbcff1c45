-- ZIPs spanning two or more counties with their top two residential shares.
WITH cw AS (
  SELECT line_no,
         CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         CASE WHEN isnan(res_ratio) THEN NULL ELSE res_ratio END AS res_ratio
  FROM zip_county
), pairs AS (
  SELECT zip, county, arg_min_null(res_ratio, line_no) AS res_ratio, min(line_no) AS line_no FROM cw GROUP BY zip, county
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM pairs
), dom AS (
  SELECT zip, county FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM cw
  ) WHERE rn = 1
)
SELECT r.zip, count(*) AS counties, d.county AS top_county,
       max(CASE WHEN rn = 1 THEN res_ratio END) AS top_share,
       max(CASE WHEN rn = 2 THEN res_ratio END) AS second_share,
       coalesce(max(CASE WHEN rn = 1 THEN res_ratio END) = max(CASE WHEN rn = 2 THEN res_ratio END), false) AS tie
FROM ranked r JOIN dom d USING (zip)
GROUP BY r.zip, d.county
HAVING count(*) >= 2
