-- Dangling and NULL reference values per (table, column); member id 0 is not dangling.
WITH refs AS (
    SELECT 'bookings' AS table_name, 'customer_id' AS column_name, customer_id AS v,
        customer_id IN (SELECT id FROM customers) AS known FROM bookings
    UNION ALL SELECT 'bookings', 'family_member_id', family_member_id,
        family_member_id = 0 OR family_member_id IN (SELECT id FROM customer_family_members) FROM bookings
    UNION ALL SELECT 'bookings', 'address_id', address_id, address_id IN (SELECT id FROM customer_addresses) FROM bookings
    UNION ALL SELECT 'bookings', 'city_id', city_id, city_id IN (SELECT id FROM cities) FROM bookings
    UNION ALL SELECT 'bookings', 'lab_id', lab_id, lab_id IN (SELECT id FROM labs) FROM bookings
    UNION ALL SELECT 'bookings', 'phlebo_id', phlebo_id, phlebo_id IN (SELECT id FROM phlebos) FROM bookings
    UNION ALL SELECT 'bookings', 'booking_by_id', booking_by_id, booking_by_id IN (SELECT id FROM manages) FROM bookings
    UNION ALL SELECT 'booking_tests', 'test_id', test_id, test_id IN (SELECT id FROM lab_tests) FROM booking_tests
    UNION ALL SELECT 'promocodes', 'promocode_category', promocode_category,
        promocode_category IN (SELECT id FROM promocode_categories) FROM promocodes
    UNION ALL SELECT 'customer_family_members', 'customer_id', customer_id,
        customer_id IN (SELECT id FROM customers) FROM customer_family_members
    UNION ALL SELECT 'customer_addresses', 'customer_id', customer_id,
        customer_id IN (SELECT id FROM customers) FROM customer_addresses
)
SELECT table_name, column_name,
    CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT known) AS BIGINT) AS dangling_rows,
    CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows
FROM refs GROUP BY table_name, column_name
