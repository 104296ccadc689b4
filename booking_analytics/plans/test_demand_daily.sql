-- Bookings and lines per day and known test.
WITH b AS (SELECT DISTINCT source, id, booking_date FROM bookings WHERE booking_date IS NOT NULL)
SELECT b.booking_date, bt.test_id, coalesce(t.title, t.master_name) AS test_name,
    CAST(count(DISTINCT (bt.source, bt.booking_id)) AS BIGINT) AS bookings, CAST(count(*) AS BIGINT) AS lines
FROM booking_tests bt JOIN lab_tests t ON t.id = bt.test_id
JOIN b ON b.source = bt.source AND b.id = bt.booking_id
GROUP BY 1, 2, 3
