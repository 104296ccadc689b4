-- Once every row has arrived: open bookings due within an hour of 2024-06-15 12:00 that no known collector holds.
SELECT DISTINCT id, alert_at, booking_date, city_id
FROM (
    SELECT *, booking_date + to_seconds(booking_time // 1800 * 1800) - INTERVAL 1 HOUR AS alert_at
    FROM bookings
    WHERE source = 'live' AND booking_time IS NOT NULL AND coalesce(lower(trim(status)), '') <> 'cancelled'
)
WHERE alert_at <= TIMESTAMP '2024-06-15 12:00:00'
    AND id NOT IN (SELECT id FROM bookings WHERE phlebo_id IN (SELECT id FROM phlebos))
