-- Values that are cleared if personal data is kept for bookings from 2024-01-01 on.
WITH recent AS (SELECT * FROM bookings WHERE booking_date >= DATE '2024-01-01' OR booking_date IS NULL),
active AS (SELECT customer_id FROM recent WHERE customer_id IS NOT NULL),
holders AS (SELECT * FROM customers WHERE id NOT IN (FROM active)),
relatives AS (
    SELECT * FROM customer_family_members
    WHERE customer_id NOT IN (FROM active) AND id NOT IN (SELECT family_member_id FROM recent WHERE family_member_id IS NOT NULL)
),
addresses AS (
    SELECT * FROM customer_addresses
    WHERE customer_id NOT IN (FROM active) AND id NOT IN (SELECT address_id FROM recent WHERE address_id IS NOT NULL)
)
SELECT 'customers' AS table_name, unnest(['first_name', 'last_name', 'gender', 'dob', 'mobile_number']) AS column_name,
    unnest([count(first_name), count(last_name), count(gender), count(dob), count(mobile_number)]) AS cleared FROM holders
UNION ALL
SELECT 'customer_family_members', unnest(['first_name', 'last_name', 'gender', 'dob']),
    unnest([count(first_name), count(last_name), count(gender), count(dob)]) FROM relatives
UNION ALL
SELECT 'customer_addresses', unnest(['pincode', 'complete_address']), unnest([count(pincode), count(complete_address)]) FROM addresses
UNION ALL
SELECT 'bookings', 'booking_note', count(booking_note) FROM bookings WHERE booking_date < DATE '2024-01-01'
