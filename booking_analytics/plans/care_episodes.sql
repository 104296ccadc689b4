-- Bookings of one holder, split wherever more than 14 days lie between two of them.
WITH known AS (
    SELECT DISTINCT source, id, customer_id, booking_date, total_paid_amount
    FROM bookings
    WHERE booking_date IS NOT NULL AND customer_id IN (SELECT id FROM customers)
),
gaps AS (
    SELECT *, booking_date - lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date) > 14 AS far
    FROM known
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE far) OVER (PARTITION BY customer_id ORDER BY booking_date) AS episode
    FROM gaps
)
SELECT
    customer_id,
    min(booking_date) AS first_date,
    max(booking_date) AS last_date,
    count(DISTINCT id) AS bookings,
    CAST(sum(total_paid_amount) AS DECIMAL(22, 2)) AS revenue
FROM numbered
GROUP BY customer_id, episode
