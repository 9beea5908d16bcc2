WITH c AS (
  SELECT DISTINCT capture_id, series_id,
         split_part(string_split(file_key, '/')[-1], '_', 1) AS path_series_id
  FROM captures
)
SELECT series_id, path_series_id, count(DISTINCT capture_id) AS captures
FROM c
WHERE series_id <> path_series_id
GROUP BY series_id, path_series_id
