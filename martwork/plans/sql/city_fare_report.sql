-- Rides, revenue and mean fare per city, with the top city marked.
WITH cities AS (
    SELECT city,
        count(*) AS total_rides,
        sum(ride_fare)::BIGINT AS total_revenue,
        round(100 * sum(ride_fare) / count(ride_fare)) / 100 AS avg_fare
    FROM driver_trips
    WHERE trip_kind = 'ride'
    GROUP BY city
)
SELECT *, coalesce(city = (
    SELECT first(city ORDER BY total_revenue DESC, city)
    FROM cities
    WHERE city IS NOT NULL AND total_revenue IS NOT NULL
), false) AS is_top_city
FROM cities
