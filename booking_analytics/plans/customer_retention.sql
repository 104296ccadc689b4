-- Holders, bookings and revenue by month of the holder's first booking and months since.
WITH b AS (
    SELECT DISTINCT source, id, customer_id, booking_date, total_paid_amount FROM bookings
    WHERE booking_date IS NOT NULL AND customer_id IN (SELECT id FROM customers)
), f AS (
    SELECT customer_id, min(booking_date) AS first_date FROM b GROUP BY customer_id
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
    CAST(date_diff('month', first_date, booking_date) AS INTEGER) AS months_after,
    count(DISTINCT b.customer_id) AS holders, count(*) AS bookings, CAST(sum(total_paid_amount) AS DECIMAL(22, 2)) AS revenue
FROM b JOIN f ON f.customer_id = b.customer_id
GROUP BY 1, 2
