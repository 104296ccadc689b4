-- Each known collector's day: distinct bookings and sorted distinct slots.
WITH b AS (
    SELECT b.id, b.phlebo_id, b.booking_date, p.first_name || ' ' || p.last_name AS phlebo_name,
        CASE WHEN b.booking_time IS NOT NULL THEN
            lpad(CAST(((b.booking_time // 1800) * 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((b.booking_time // 1800) * 30) % 60 AS VARCHAR), 2, '0') || ' - '
            || lpad(CAST(((b.booking_time // 1800) * 30 + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((b.booking_time // 1800) * 30 + 30) % 60 AS VARCHAR), 2, '0')
        END AS slot
    FROM bookings b JOIN phlebos p ON p.id = b.phlebo_id
    WHERE b.booking_date IS NOT NULL
)
SELECT phlebo_id, booking_date, phlebo_name, CAST(count(DISTINCT id) AS BIGINT) AS bookings,
    string_agg(DISTINCT slot, ', ' ORDER BY slot) AS slots
FROM b GROUP BY phlebo_id, booking_date, phlebo_name
