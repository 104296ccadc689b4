-- Rows landed per table: every row, repeats and dangling references kept.
SELECT 'bookings' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL SELECT 'booking_tests', count(*) FROM booking_tests
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'customer_family_members', count(*) FROM customer_family_members
UNION ALL SELECT 'customer_addresses', count(*) FROM customer_addresses
UNION ALL SELECT 'promocodes', count(*) FROM promocodes
UNION ALL SELECT 'promocode_categories', count(*) FROM promocode_categories
UNION ALL SELECT 'lab_tests', count(*) FROM lab_tests
UNION ALL SELECT 'phlebos', count(*) FROM phlebos
UNION ALL SELECT 'manages', count(*) FROM manages
UNION ALL SELECT 'labs', count(*) FROM labs
UNION ALL SELECT 'cities', count(*) FROM cities
