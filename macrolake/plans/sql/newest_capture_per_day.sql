WITH ranked AS (
  SELECT series_id, captured_date, capture_id, captured_ts,
         row_number() OVER (PARTITION BY series_id, captured_date ORDER BY captured_ts DESC, capture_id DESC) AS r,
         count(DISTINCT capture_id) OVER (PARTITION BY series_id, captured_date) AS versions
  FROM captures
)
SELECT series_id, captured_date, capture_id, captured_ts, versions FROM ranked WHERE r = 1
