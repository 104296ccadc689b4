-- Codes outside the label tables, NULL included, with their booking counts.
WITH b AS (SELECT DISTINCT source, id, booking_admin_type, booking_tracking_id FROM bookings)
SELECT 'booking_admin_type' AS code_name, booking_admin_type AS code_value, CAST(count(*) AS BIGINT) AS booking_count
FROM b WHERE booking_admin_type IS NULL OR booking_admin_type NOT BETWEEN 1 AND 5 GROUP BY 2
UNION ALL
SELECT 'booking_tracking_id', booking_tracking_id, CAST(count(*) AS BIGINT)
FROM b WHERE booking_tracking_id IS NULL OR booking_tracking_id NOT BETWEEN 1 AND 9 GROUP BY 2
