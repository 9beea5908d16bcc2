WITH first_landing AS (
  SELECT capture_id, any_value(captured_date) AS captured_date, any_value(captured_ts) AS captured_ts,
         min(landed_ts) AS landed_ts
  FROM captures GROUP BY capture_id
), d AS (
  SELECT *, epoch_us(landed_ts) - epoch_us(captured_ts) AS delay_us FROM first_landing
)
SELECT captured_date,
       count(*) AS captures,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_ts) AS DATE) > captured_date) AS landed_after_day
FROM d GROUP BY captured_date
