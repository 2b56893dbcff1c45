-- Bodies delivered under two or more file names.
WITH latest_all AS (
  SELECT path, arg_max_null(sender, {'t': received_at, 's': coalesce(sender, '')}) AS sender, max(received_at) AS received_at,
         arg_max_null(body, {'t': received_at, 's': coalesce(sender, '')}) AS body
  FROM bundle_files GROUP BY path
), files AS (
  SELECT * FROM latest_all
  WHERE starts_with(path, 'fhir/') AND ends_with(path, '.json') AND strpos(substr(path, 6), '/') = 0 AND body <> ''
)
SELECT arg_min(path, {'r': received_at, 'p': path}) AS first_path, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM files GROUP BY body HAVING count(*) >= 2
