-- Rides and revenue per driver_id, with the top earner marked.
SELECT driver_id,
    count(*) AS total_rides,
    sum(ride_fare)::BIGINT AS total_revenue,
    total_revenue IS NOT NULL
        AND row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, driver_id) = 1
        AS is_top_earner
FROM driver_trips
WHERE trip_kind = 'ride' AND driver_id IS NOT NULL
GROUP BY driver_id
