WITH ids AS (
  SELECT series_id FROM watchlist
  UNION SELECT series_id FROM series_meta WHERE series_id IS NOT NULL
  UNION SELECT series_id FROM fact_observations
), c AS (
  SELECT i.series_id,
         EXISTS (SELECT 1 FROM watchlist w WHERE w.series_id = i.series_id) AS tracked,
         (SELECT count(*) FROM series_meta m WHERE m.series_id = i.series_id) AS meta_rows,
         (SELECT count(*) FROM fact_observations f WHERE f.series_id = i.series_id) AS fact_rows
  FROM ids i
)
SELECT series_id, tracked, meta_rows, fact_rows,
       CASE WHEN meta_rows > 1 THEN 'duplicate_meta'
            WHEN (tracked OR fact_rows > 0) AND meta_rows = 0 THEN 'no_meta'
            WHEN meta_rows > 0 AND NOT tracked AND fact_rows = 0 THEN 'untracked'
       END AS issue
FROM c
