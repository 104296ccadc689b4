-- Staff user named by booking_by_id.
WITH b AS (SELECT DISTINCT source, id, booking_by_id FROM bookings)
SELECT b.source, b.id, m.first_name || ' ' || m.last_name AS created_by_name
FROM b LEFT JOIN manages m ON m.id = b.booking_by_id
