SELECT series_id, series_name, position, rank() OVER (ORDER BY position) AS rank
FROM watchlist
