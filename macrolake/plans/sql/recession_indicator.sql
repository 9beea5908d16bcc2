WITH w AS (
  SELECT observation_date, value AS unrate,
         sum(CAST(value * 1000000 AS HUGEINT)) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(value) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
         min(value) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS unrate_12mo_min
  FROM fact_observations
  WHERE value IS NOT NULL AND quality_flag = 'PASSED' AND series_id = 'URATE'
  WINDOW o AS (PARTITION BY series_id ORDER BY observation_date)
), g AS (
  -- gap x n3 in millionths; never negative
  SELECT *, s3 - n3 * CAST(unrate_12mo_min * 1000000 AS HUGEINT) AS num FROM w
)
SELECT observation_date, unrate,
       CAST(s3 AS DOUBLE) / n3 / 1000000 AS unrate_3mo_avg,
       unrate_12mo_min,
       ((200 * num + n3 * 1000000) // (2 * n3 * 1000000)) / 100.0 :: DOUBLE AS sahm_rule_value,
       num >= 500000 * n3 AS recession_signal,
       CASE WHEN num >= 500000 * n3 THEN 'RECESSION SIGNAL'
            WHEN num >= 300000 * n3 THEN 'ELEVATED RISK'
            WHEN num >= 100000 * n3 THEN 'WATCH'
            ELSE 'NORMAL' END AS economic_regime
FROM g
