-- Deliveries and their mean time per day.
SELECT trip_date, count(*) AS total_deliveries, avg(delivery_time_minutes) AS avg_minutes
FROM driver_trips
WHERE trip_kind = 'delivery'
GROUP BY trip_date
