-- Each ZIP's visits split across its counties by residential share.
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
), cw AS (
  SELECT line_no, CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip, CASE WHEN length(county) >= 5 THEN county ELSE lpad(county, 5, '0') END AS county,
         CASE WHEN isnan(res_ratio) THEN NULL ELSE res_ratio END AS res_ratio
  FROM zip_county
), dominant AS (
  SELECT zip, county FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY res_ratio DESC NULLS LAST, line_no) AS rn FROM cw
  ) WHERE rn = 1
), pairs AS (
  SELECT zip, county, coalesce(arg_min_null(res_ratio, line_no), 0) AS r FROM cw GROUP BY zip, county
), shares AS (
  SELECT zip, county, CASE WHEN sum(r) OVER (PARTITION BY zip) > 0 THEN r / sum(r) OVER (PARTITION BY zip)
                           ELSE 1.0 / count(*) OVER (PARTITION BY zip) END AS share FROM pairs
), per_zip AS (
  SELECT CASE WHEN length(ZipCode) >= 5 THEN ZipCode ELSE lpad(ZipCode, 5, '0') END AS zip, CASE WHEN TRY_CAST(Year AS BIGINT) IS NULL THEN 'Unknown' WHEN TRY_CAST(Year AS BIGINT) <= 2015 THEN '2014' WHEN TRY_CAST(Year AS BIGINT) <= 2017 THEN '2016' WHEN TRY_CAST(Year AS BIGINT) <= 2019 THEN '2018' WHEN TRY_CAST(Year AS BIGINT) <= 2021 THEN '2020' ELSE '2022' END AS SVI_Year, count(*) AS n FROM visits WHERE ZipCode IS NOT NULL GROUP BY 1, 2
)
SELECT s.county AS FIPS_Code, p.SVI_Year, sum(p.n * s.share) AS visits FROM per_zip p JOIN shares s USING (zip)
GROUP BY 1, 2 HAVING sum(p.n * s.share) > 0
