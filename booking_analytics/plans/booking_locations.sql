-- Lab, city and collection address of each booking.
WITH b AS (SELECT DISTINCT source, id, lab_id, city_id, address_id FROM bookings)
SELECT b.source, b.id, l.name AS lab_name, c.name AS city_name, a.pincode, a.complete_address
FROM b LEFT JOIN labs l ON l.id = b.lab_id
LEFT JOIN cities c ON c.id = b.city_id
LEFT JOIN customer_addresses a ON a.id = b.address_id
