WITH staged AS (
  SELECT series_id, observation_date, CAST(value * 1000000 AS HUGEINT) AS v
  FROM fact_observations
  WHERE value IS NOT NULL AND quality_flag = 'PASSED'
), w AS (
  SELECT *, lag(v, 1) OVER o AS b1,
         sum(v) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
         count(v) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12
  FROM staged WINDOW o AS (PARTITION BY series_id ORDER BY observation_date)
), m AS (
  SELECT *, CASE WHEN b1 IS NULL OR b1 = 0 THEN NULL
                 ELSE sign(v - b1) * sign(b1) * ((20000 * abs(v - b1) + abs(b1)) // (2 * abs(b1))) END AS mom
  FROM w
)
SELECT series_id, observation_date,
       CASE WHEN mom > 0 THEN 'UP' WHEN mom < 0 THEN 'DOWN' ELSE 'FLAT' END AS trend_direction,
       CASE WHEN 100 * v * n12 > 105 * s12 THEN 'ABOVE_AVERAGE'
            WHEN 100 * v * n12 < 95 * s12 THEN 'BELOW_AVERAGE'
            ELSE 'NORMAL' END AS value_status
FROM m
