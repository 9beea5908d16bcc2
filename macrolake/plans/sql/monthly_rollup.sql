SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month_start,
       count(*) AS observations,
       CAST(sum(CAST(value * 1000000 AS HUGEINT)) AS DOUBLE) / count(*) / 1000000 AS mean_value,
       arg_max(value, observation_date) AS last_value,
       min(value) AS min_value, max(value) AS max_value
FROM fact_observations
WHERE value IS NOT NULL AND quality_flag = 'PASSED'
GROUP BY series_id, month_start
