-- Bookings not marked admin whose creator id names a staff user.
WITH b AS (SELECT DISTINCT source, id, booking_by, booking_by_id FROM bookings)
SELECT b.source, b.id, b.booking_by, b.booking_by_id, m.first_name || ' ' || m.last_name AS created_by_name
FROM b JOIN manages m ON m.id = b.booking_by_id
WHERE b.booking_by IS NULL OR lower(b.booking_by) <> 'admin'
