WITH k AS (
  SELECT object_key, size_bytes,
         string_split(object_key, '/')[-1] AS file_name,
         CASE WHEN starts_with(object_key, 'raw/indicators/') THEN
           try_strptime(concat_ws('-', string_split(object_key, '/')[3], string_split(object_key, '/')[4],
                                  string_split(object_key, '/')[5]), '%Y-%m-%d')::DATE END AS key_date0
  FROM landing_listing
), d AS (
  SELECT *, CASE WHEN regexp_matches(concat_ws('-', string_split(object_key, '/')[3], string_split(object_key, '/')[4],
                                  string_split(object_key, '/')[5]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN key_date0 END AS key_date,
         contains(object_key, 'pipeline_summary') AS is_summary
  FROM k
), c AS (
  SELECT *, coalesce(ends_with(file_name, '.json') AND NOT is_summary
                     AND ends_with(file_name, '_' || strftime(key_date, '%Y-%m-%d') || '.json')
                     AND length(file_name) > length('_' || strftime(key_date, '%Y-%m-%d') || '.json'), false) AS is_capture
  FROM d
)
SELECT object_key, file_name, key_date, is_summary, is_capture,
       CASE WHEN is_capture THEN split_part(file_name, '_', 1) END AS path_series_id, size_bytes
FROM c
