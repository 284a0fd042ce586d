-- Deliveries and mean time per courier, with the fastest marked.
SELECT driver_id,
    count(*) AS total_deliveries,
    avg(delivery_time_minutes) AS avg_minutes,
    count(*) > 2 AS more_than_two,
    avg_minutes IS NOT NULL
        AND row_number() OVER (ORDER BY avg_minutes NULLS LAST, driver_id) = 1 AS is_fastest
FROM driver_trips
WHERE trip_kind = 'delivery' AND driver_id IS NOT NULL
GROUP BY driver_id
