-- Distinct bundle paths read by a run, from the latest listed copy (a copy naming its sender wins a tie).
SELECT path, arg_max_null(sender, {'t': received_at, 's': coalesce(sender, '')}) AS sender,
       max(received_at) AS received_at,
       CAST(arg_max_null(strlen(body), {'t': received_at, 's': coalesce(sender, '')}) AS BIGINT) AS bytes
FROM bundle_files
WHERE starts_with(path, 'fhir/') AND ends_with(path, '.json') AND strpos(substr(path, 6), '/') = 0
GROUP BY path
