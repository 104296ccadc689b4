-- Account holder's phone for every booking.
WITH b AS (SELECT DISTINCT source, id, customer_id FROM bookings)
SELECT b.source, b.id, c.mobile_number FROM b LEFT JOIN customers c ON c.id = b.customer_id
