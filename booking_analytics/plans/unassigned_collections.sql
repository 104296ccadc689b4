-- In-window bookings (run date 2024-06-15) with no known collector.
WITH b AS (
    SELECT DISTINCT source, id, booking_date, booking_time, phlebo_id, city_id, address_id, status FROM bookings
    WHERE booking_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-16'
)
SELECT b.source, b.id, b.booking_date,
    lpad(CAST(((b.booking_time // 1800) * 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((b.booking_time // 1800) * 30) % 60 AS VARCHAR), 2, '0') || ' - '
    || lpad(CAST(((b.booking_time // 1800) * 30 + 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((b.booking_time // 1800) * 30 + 30) % 60 AS VARCHAR), 2, '0') AS slot,
    c.name AS city_name, a.pincode, b.status
FROM b LEFT JOIN cities c ON c.id = b.city_id LEFT JOIN customer_addresses a ON a.id = b.address_id
WHERE b.phlebo_id IS NULL OR b.phlebo_id NOT IN (SELECT id FROM phlebos)
