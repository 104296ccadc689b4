-- Known collectors with two or more distinct bookings in one slot of a day.
WITH b AS (
    SELECT b.id, b.phlebo_id, b.booking_date, p.first_name || ' ' || p.last_name AS phlebo_name, (b.booking_time // 1800) * 30 AS m
    FROM bookings b JOIN phlebos p ON p.id = b.phlebo_id
    WHERE b.booking_date IS NOT NULL AND b.booking_time IS NOT NULL AND lower(trim(b.status)) IS DISTINCT FROM 'cancelled'
)
SELECT phlebo_id, booking_date,
    lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') || ' - '
    || lpad(CAST((m + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((m + 30) % 60 AS VARCHAR), 2, '0') AS slot,
    phlebo_name, CAST(count(DISTINCT id) AS BIGINT) AS bookings
FROM b GROUP BY phlebo_id, booking_date, m, phlebo_name
HAVING count(DISTINCT id) >= 2
