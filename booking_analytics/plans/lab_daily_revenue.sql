-- Per lab and day: bookings and exact money sums.
WITH b AS (
    SELECT DISTINCT source, id, booking_date, lab_id, total_actual_amount, discount_amount, total_paid_amount
    FROM bookings WHERE booking_date IS NOT NULL
)
SELECT b.booking_date, b.lab_id, l.name AS lab_name, CAST(count(*) AS BIGINT) AS bookings,
    sum(b.total_actual_amount) AS actual, sum(b.total_actual_amount - b.discount_amount) AS mrp,
    sum(b.total_paid_amount) AS revenue
FROM b LEFT JOIN labs l ON l.id = b.lab_id GROUP BY b.booking_date, b.lab_id, l.name
