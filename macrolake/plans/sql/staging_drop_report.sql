SELECT series_id,
       count(*) AS total_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE value IS NOT NULL AND quality_flag IS DISTINCT FROM 'PASSED') AS flag_not_passed,
       count(*) FILTER (WHERE value IS NOT NULL AND quality_flag = 'PASSED') AS staged_rows
FROM fact_observations
GROUP BY series_id
