SELECT f.series_id, f.observation_date, m.series_name, m.frequency, m.units, m.source
FROM fact_observations f
LEFT JOIN series_meta m ON m.series_id = f.series_id
WHERE f.value IS NOT NULL AND f.quality_flag = 'PASSED'
