-- Half-hour slot label of every booking's time.
WITH b AS (SELECT DISTINCT source, id, booking_time, (booking_time // 1800) * 30 AS m FROM bookings)
SELECT source, id, booking_time,
    lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') || ' - '
    || lpad(CAST((m + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((m + 30) % 60 AS VARCHAR), 2, '0') AS slot
FROM b
