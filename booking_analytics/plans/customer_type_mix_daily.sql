-- Bookings and revenue per day and customer type (brand 'Platform').
WITH b AS (SELECT DISTINCT source, id, booking_date, booking_admin_type, total_paid_amount FROM bookings WHERE booking_date IS NOT NULL)
SELECT booking_date,
    CASE booking_admin_type WHEN 1 THEN 'P1 - Platform New' WHEN 2 THEN 'P2 - Platform Repeat'
        WHEN 3 THEN 'L1 - Lab New' WHEN 4 THEN 'L2 - Lab Repeat' WHEN 5 THEN 'C - Corporate Lead' END AS customer_type,
    CAST(count(*) AS BIGINT) AS bookings, sum(total_paid_amount) AS revenue
FROM b GROUP BY ALL
