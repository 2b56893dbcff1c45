-- Pearson correlation of poverty and visits per 1,000 per release year.
WITH latest_all AS (
  SELECT path, arg_max_null(sender, {'t': received_at, 's': coalesce(sender, '')}) AS sender, max(received_at) AS received_at,
         arg_max_null(body, {'t': received_at, 's': coalesce(sender, '')}) AS body
  FROM bundle_files GROUP BY path
), latest AS (
  SELECT * FROM latest_all
  WHERE starts_with(path, 'fhir/') AND ends_with(path, '.json') AND strpos(substr(path, 6), '/') = 0
), docs AS (
  SELECT path, received_at, CAST(body AS JSON) AS doc FROM latest
  WHERE json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
), arrays AS (
  SELECT path, CAST(json_extract(doc, '$.entry') AS JSON[]) AS arr FROM docs WHERE json_type(doc, '$.entry') = 'ARRAY'
), entries AS (
  SELECT path, arr, generate_subscripts(arr, 1) AS i FROM arrays
), resources AS (
  SELECT path, i - 1 AS position, json_extract(arr[i], '$.resource') AS r,
         json_extract_string(arr[i], '$.resource.resourceType') AS rt
  FROM entries
), first_patients AS (
  SELECT path, arg_min(r, position) AS p FROM resources WHERE rt = 'Patient' GROUP BY path
), usable AS (
  SELECT f.path, d.received_at, f.p, json_extract_string(f.p, '$.id') AS pid
  FROM first_patients f JOIN docs d USING (path)
  WHERE json_extract_string(f.p, '$.id') IS NOT NULL AND json_extract_string(f.p, '$.id') <> ''
), enc AS (
  SELECT u.path, u.received_at, x.position, json_extract_string(x.r, '$.id') AS encounter_id, u.pid AS patient_id,
         json_extract_string(x.r, '$.class.code') AS class_code,
         json_extract_string(x.r, '$.period.start') AS start,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].code') IS NULL THEN 'No Code'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].code') END AS reason_code,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].display') IS NULL THEN 'Unknown Reason'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].display') END AS reason_text,
         CASE WHEN json_type(u.p, '$.address[0].city') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].city') END AS city,
         CASE WHEN json_type(u.p, '$.address[0].state') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].state') END AS state,
         CASE WHEN json_type(u.p, '$.address[0].postalCode') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].postalCode') END AS zip
  FROM usable u JOIN resources x ON x.path = u.path
  WHERE x.rt = 'Encounter'
), visits AS (
  SELECT path, received_at, position, encounter_id, start, patient_id AS Patient_ID,
         CASE WHEN length(start) >= 4 THEN substr(start, 1, 4) ELSE 'Unknown' END AS Year,
         city AS City, state AS State, zip AS ZipCode, reason_code AS ER_Reason_Code, reason_text AS ER_Reason_Text
  FROM enc WHERE class_code = 'EMER'
), burden AS (
  SELECT Year, State, City, ZipCode, ER_Reason_Code, ER_Reason_Text, count(*) AS Total_ER_Visits
  FROM visits
  WHERE Year IS NOT NULL AND State IS NOT NULL AND City IS NOT NULL AND ZipCode IS NOT NULL
    AND ER_Reason_Code IS NOT NULL AND ER_Reason_Text IS NOT NULL
  GROUP BY ALL
), cw AS (
  SELECT line_no, CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip, CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         CASE WHEN isnan(res_ratio) THEN NULL ELSE res_ratio END AS res_ratio
  FROM zip_county
), dominant AS (
  SELECT zip, county FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM cw
  ) WHERE rn = 1
), mapped AS (
  SELECT b.Year, b.State, b.City, CASE WHEN length(b.ZipCode) >= 5 THEN b.ZipCode ELSE lpad(b.ZipCode, 5, '0') END AS ZipCode, b.ER_Reason_Code, b.ER_Reason_Text,
         b.Total_ER_Visits, d.county AS FIPS_Code
  FROM burden b LEFT JOIN dominant d ON d.zip = CASE WHEN length(b.ZipCode) >= 5 THEN b.ZipCode ELSE lpad(b.ZipCode, 5, '0') END
), rollup AS (
  SELECT FIPS_Code, CASE WHEN TRY_CAST(Year AS BIGINT) IS NULL THEN 'Unknown' WHEN TRY_CAST(Year AS BIGINT) <= 2015 THEN '2014' WHEN TRY_CAST(Year AS BIGINT) <= 2017 THEN '2016' WHEN TRY_CAST(Year AS BIGINT) <= 2019 THEN '2018' WHEN TRY_CAST(Year AS BIGINT) <= 2021 THEN '2020' ELSE '2022' END AS SVI_Year, ER_Reason_Text, CAST(sum(Total_ER_Visits) AS BIGINT) AS visits
  FROM mapped WHERE FIPS_Code IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT FIPS_Code, SVI_Year, CAST(sum(visits) AS BIGINT) AS total FROM rollup GROUP BY ALL
), panel_src AS (
  SELECT r.*, f.header, split_part(r.file_name, '_', 2) AS yr FROM svi_rows r JOIN svi_files f USING (file_name)
  WHERE regexp_matches(r.file_name, '^SVI_[^/]*_US_county\.csv$')
), panel_lines AS (
  SELECT file_name, line_no, yr AS Year,
         CASE WHEN length(replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', '')) >= 5 THEN replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', '') ELSE lpad(replace(CASE WHEN list_contains(header, 'FIPS') THEN fips WHEN list_contains(header, 'STCNTY') THEN stcnty END, '.0', ''), 5, '0') END AS FIPS_Code,
         CASE WHEN list_contains(header, 'STATE') THEN state END AS State,
         CASE WHEN list_contains(header, 'COUNTY') THEN county END AS County,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_POV150') THEN ep_pov150 WHEN list_contains(header, 'EP_POV') THEN ep_pov END AS DOUBLE) AS Poverty_Percentage,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_UNEMP') THEN ep_unemp END AS DOUBLE) AS Unemployment_Percentage,
         TRY_CAST(CASE WHEN list_contains(header, 'EP_NOHSDP') THEN ep_nohsdp END AS DOUBLE) AS No_High_School_Diploma_Percentage,
         TRY_CAST(e_totpop AS DOUBLE) AS population
  FROM panel_src
), firsts AS (
  SELECT FIPS_Code, Year, arg_min_null(Poverty_Percentage, line_no) AS pov,
         arg_min_null(Unemployment_Percentage, line_no) AS unemp,
         arg_min_null(No_High_School_Diploma_Percentage, line_no) AS nohs,
         arg_min_null(population, line_no) AS population
  FROM panel_lines GROUP BY FIPS_Code, Year
), rate AS (
  SELECT t.FIPS_Code, t.SVI_Year AS Year, t.total AS visits, f.population,
         CASE WHEN f.population > 0 THEN 1000.0 * t.total / f.population END AS per_1000
  FROM totals t JOIN firsts f ON f.FIPS_Code = t.FIPS_Code AND f.Year = t.SVI_Year
), pairs AS (
  SELECT r.Year, f.pov AS x, r.per_1000 AS y FROM rate r JOIN firsts f ON f.FIPS_Code = r.FIPS_Code AND f.Year = r.Year
  WHERE r.per_1000 IS NOT NULL AND f.pov IS NOT NULL AND f.pov <> -999
)
SELECT Year, count(*) AS n, CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson
FROM pairs GROUP BY Year HAVING count(*) >= 3
