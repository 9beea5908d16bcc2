SELECT series_id, observation_date, value AS current_value,
       lag(value, 12) OVER w AS value_1yr_ago,
       lag(value, 1) OVER w AS value_1mo_ago
FROM fact_observations
WHERE value IS NOT NULL AND quality_flag = 'PASSED'
WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
