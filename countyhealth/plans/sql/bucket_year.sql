-- Per distinct visit year: its release bucket and visits.
WITH listed AS (
  SELECT path, sender, received_at, body FROM bundle_files
  WHERE starts_with(path, 'fhir/') AND ends_with(path, '.json') AND strpos(substr(path, 6), '/') = 0
), latest AS (
  SELECT path, arg_max(body, received_at) AS body FROM listed GROUP BY path
), docs AS (
  SELECT path, CAST(body AS JSON) AS doc FROM latest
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
  SELECT path, p, json_extract_string(p, '$.id') AS pid FROM first_patients
  WHERE json_extract_string(p, '$.id') IS NOT NULL AND json_extract_string(p, '$.id') <> ''
), visits AS (
  SELECT u.path, x.position, u.pid AS Patient_ID,
         CASE WHEN length(json_extract_string(x.r, '$.period.start')) >= 4
              THEN substr(json_extract_string(x.r, '$.period.start'), 1, 4) ELSE 'Unknown' END AS Year,
         CASE WHEN json_type(u.p, '$.address[0].city') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].city') END AS City,
         CASE WHEN json_type(u.p, '$.address[0].state') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].state') END AS State,
         CASE WHEN json_type(u.p, '$.address[0].postalCode') IS NULL THEN 'Unknown'
              ELSE json_extract_string(u.p, '$.address[0].postalCode') END AS ZipCode,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].code') IS NULL THEN 'No Code'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].code') END AS ER_Reason_Code,
         CASE WHEN json_type(x.r, '$.reasonCode[0].coding[0].display') IS NULL THEN 'Unknown Reason'
              ELSE json_extract_string(x.r, '$.reasonCode[0].coding[0].display') END AS ER_Reason_Text
  FROM usable u JOIN resources x ON x.path = u.path
  WHERE x.rt = 'Encounter' AND json_extract_string(x.r, '$.class.code') = 'EMER'
)
SELECT Year,
       CASE WHEN TRY_CAST(Year AS BIGINT) IS NULL THEN 'Unknown'
            WHEN TRY_CAST(Year AS BIGINT) <= 2015 THEN '2014' WHEN TRY_CAST(Year AS BIGINT) <= 2017 THEN '2016'
            WHEN TRY_CAST(Year AS BIGINT) <= 2019 THEN '2018' WHEN TRY_CAST(Year AS BIGINT) <= 2021 THEN '2020'
            ELSE '2022' END AS SVI_Year, count(*) AS visits
FROM visits GROUP BY Year
