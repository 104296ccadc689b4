-- Failing rows per table and check.
WITH k AS (
    SELECT 'bookings' AS t, CAST(id AS VARCHAR) AS k FROM bookings UNION ALL
    SELECT 'booking_tests', CAST(booking_id AS VARCHAR) FROM booking_tests UNION ALL
    SELECT 'customers', CAST(id AS VARCHAR) FROM customers UNION ALL
    SELECT 'customer_family_members', CAST(id AS VARCHAR) FROM customer_family_members UNION ALL
    SELECT 'customer_addresses', CAST(id AS VARCHAR) FROM customer_addresses UNION ALL
    SELECT 'promocodes', CAST(id AS VARCHAR) FROM promocodes UNION ALL
    SELECT 'promocode_categories', CAST(id AS VARCHAR) FROM promocode_categories UNION ALL
    SELECT 'lab_tests', CAST(id AS VARCHAR) FROM lab_tests UNION ALL
    SELECT 'phlebos', CAST(id AS VARCHAR) FROM phlebos UNION ALL
    SELECT 'manages', CAST(id AS VARCHAR) FROM manages UNION ALL
    SELECT 'labs', CAST(id AS VARCHAR) FROM labs UNION ALL
    SELECT 'cities', CAST(id AS VARCHAR) FROM cities
),
null_key AS (SELECT t AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE k IS NULL) AS failed_rows FROM k GROUP BY t),
repeated AS (
    SELECT t AS table_name, 'repeated_key' AS check_name, coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS failed_rows
    FROM (SELECT t, k, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY t, k)
    WHERE t NOT IN ('bookings', 'booking_tests') GROUP BY t
),
variants AS (SELECT source, id, count(*) AS n FROM (SELECT DISTINCT * FROM bookings) GROUP BY source, id),
smallest AS (
    SELECT b.source, b.id, count(*) AS copies FROM bookings b
    JOIN (SELECT source, id, min(b2) AS lo FROM (SELECT source, id, b2 FROM (
        SELECT source, id, struct_pack(booking_date, booking_time, created_at, customer_id, family_member_id, address_id,
            city_id, lab_id, lab_branch_id, phlebo_id, booking_by, booking_by_id, booking_admin_type, booking_tracking_id,
            status, booking_status, promocode, booking_note, total_admin_commission, fixed_admin_commission,
            total_actual_amount, discount_amount, promocode_discount_amount, redeem_coin, total_paid_amount) AS b2
        FROM bookings)) GROUP BY source, id) m ON m.source = b.source AND m.id = b.id
    WHERE struct_pack(b.booking_date, b.booking_time, b.created_at, b.customer_id, b.family_member_id, b.address_id,
            b.city_id, b.lab_id, b.lab_branch_id, b.phlebo_id, b.booking_by, b.booking_by_id, b.booking_admin_type,
            b.booking_tracking_id, b.status, b.booking_status, b.promocode, b.booking_note, b.total_admin_commission,
            b.fixed_admin_commission, b.total_actual_amount, b.discount_amount, b.promocode_discount_amount,
            b.redeem_coin, b.total_paid_amount) IS NOT DISTINCT FROM m.lo
    GROUP BY b.source, b.id
),
conflicting AS (
    SELECT 'bookings' AS table_name, 'conflicting_repeat' AS check_name,
        coalesce((SELECT sum(t.n - s.copies) FROM (SELECT source, id, count(*) AS n FROM bookings GROUP BY source, id) t
            JOIN variants v USING (source, id) JOIN smallest s USING (source, id) WHERE v.n > 1), 0) AS failed_rows
),
bad_source AS (
    SELECT 'bookings' AS table_name, 'bad_source' AS check_name, count(*) FILTER (WHERE source IS NULL OR source NOT IN ('live', 'history')) AS failed_rows FROM bookings
    UNION ALL
    SELECT 'booking_tests', 'bad_source', count(*) FILTER (WHERE source IS NULL OR source NOT IN ('live', 'history')) FROM booking_tests
),
time_range AS (
    SELECT 'bookings' AS table_name, 'time_out_of_range' AS check_name,
        count(*) FILTER (WHERE booking_time IS NOT NULL AND (booking_time < 0 OR booking_time > 86399)) AS failed_rows FROM bookings
)
SELECT table_name, check_name, CAST(failed_rows AS BIGINT) AS failed_rows FROM (
    SELECT * FROM null_key UNION ALL SELECT * FROM repeated UNION ALL SELECT * FROM conflicting
    UNION ALL SELECT * FROM bad_source UNION ALL SELECT * FROM time_range
)
