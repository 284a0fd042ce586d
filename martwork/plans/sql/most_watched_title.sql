-- The title with the most viewings.
SELECT movie_name, count(*) AS view_count
FROM watch_history
WHERE movie_name IS NOT NULL
GROUP BY ALL
ORDER BY view_count DESC, movie_name
LIMIT 1
