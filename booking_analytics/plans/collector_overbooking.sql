-- Collectors whose distinct bookings in one slot exceed their limit (1 if none is set), by city.
WITH b AS (
    SELECT b.id, b.phlebo_id, b.city_id, b.booking_date, (b.booking_time // 1800) * 30 AS m
    FROM bookings b
    WHERE b.booking_date IS NOT NULL AND b.booking_time IS NOT NULL AND lower(trim(b.status)) IS DISTINCT FROM 'cancelled'
), loads AS (
    SELECT phlebo_id, booking_date, m, count(DISTINCT id) AS load FROM b GROUP BY ALL
), cities_held AS (
    SELECT phlebo_id, booking_date, m, city_id, count(DISTINCT id) AS city_load FROM b GROUP BY ALL
)
SELECT h.booking_date, h.city_id,
    lpad(CAST(h.m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(h.m % 60 AS VARCHAR), 2, '0') || ' - '
    || lpad(CAST((h.m + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((h.m + 30) % 60 AS VARCHAR), 2, '0') AS slot,
    h.phlebo_id, c.name AS city_name, p.first_name || ' ' || p.last_name AS phlebo_name,
    h.city_load, l.load, coalesce(x.slot_limit, 1) AS slot_limit
FROM cities_held h
JOIN loads l ON l.phlebo_id = h.phlebo_id AND l.booking_date = h.booking_date AND l.m = h.m
JOIN phlebos p ON p.id = h.phlebo_id
LEFT JOIN phlebo_limits x ON x.phlebo_id = h.phlebo_id
LEFT JOIN cities c ON c.id = h.city_id
WHERE l.load > coalesce(x.slot_limit, 1)
