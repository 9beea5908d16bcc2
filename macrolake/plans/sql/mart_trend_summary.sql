WITH staged AS (
  SELECT series_id, observation_date, CAST(value * 1000000 AS HUGEINT) AS v
  FROM fact_observations
  WHERE value IS NOT NULL AND quality_flag = 'PASSED'
), w AS (
  SELECT *, lag(v, 1) OVER o AS b1,
         sum(v) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
         count(v) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12
  FROM staged WINDOW o AS (PARTITION BY series_id ORDER BY observation_date)
), l AS (
  SELECT series_id,
         CASE WHEN b1 IS NULL OR b1 = 0 THEN 0
              ELSE sign(v - b1) * sign(b1) * ((20000 * abs(v - b1) + abs(b1)) // (2 * abs(b1))) END AS mom,
         CASE WHEN 100 * v * n12 > 105 * s12 THEN 'ABOVE_AVERAGE'
              WHEN 100 * v * n12 < 95 * s12 THEN 'BELOW_AVERAGE'
              ELSE 'NORMAL' END AS status
  FROM w
)
SELECT series_id, count(*) AS rows,
       count(*) FILTER (WHERE mom > 0) AS up,
       count(*) FILTER (WHERE mom < 0) AS down,
       count(*) FILTER (WHERE mom = 0) AS flat,
       count(*) FILTER (WHERE status = 'ABOVE_AVERAGE') AS above_average,
       count(*) FILTER (WHERE status = 'BELOW_AVERAGE') AS below_average,
       count(*) FILTER (WHERE status = 'NORMAL') AS normal
FROM l GROUP BY series_id
