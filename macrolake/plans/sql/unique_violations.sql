SELECT series_id, count(*) AS rows
FROM series_meta
WHERE series_id IS NOT NULL
GROUP BY series_id
HAVING count(*) > 1
