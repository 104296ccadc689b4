-- Distinct booking ids per day, city name and half-hour slot.
WITH b AS (
    SELECT b.id, b.booking_date, c.name AS city_name, (b.booking_time // 1800) * 30 AS m
    FROM bookings b LEFT JOIN cities c ON c.id = b.city_id
    WHERE b.booking_date IS NOT NULL AND b.booking_time IS NOT NULL
)
SELECT booking_date, city_name,
    lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') || ' - '
    || lpad(CAST((m + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((m + 30) % 60 AS VARCHAR), 2, '0') AS slot,
    CAST(count(DISTINCT id) AS BIGINT) AS bookings
FROM b GROUP BY ALL
