SELECT observation_date, value AS unrate,
       CAST(sum(CAST(value * 1000000 AS HUGEINT)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 1000000 AS unrate_3mo_avg,
       min(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS unrate_12mo_min
FROM fact_observations
WHERE value IS NOT NULL AND quality_flag = 'PASSED' AND series_id = 'URATE'
WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
