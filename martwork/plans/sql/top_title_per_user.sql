-- Each user's titles with the most minutes.
SELECT user_id, movie_name, sum(watch_time_minutes)::BIGINT AS total_minutes
FROM watch_history
WHERE user_id IS NOT NULL AND movie_name IS NOT NULL
GROUP BY user_id, movie_name
QUALIFY total_minutes = max(total_minutes) OVER (PARTITION BY user_id)
