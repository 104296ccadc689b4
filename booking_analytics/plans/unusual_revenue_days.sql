-- Days before 2024-06-15 more than three standard deviations from the lab's last 28 days, in whole cents.
WITH booked AS (
    SELECT DISTINCT source, id, lab_id, booking_date, total_paid_amount
    FROM bookings
    WHERE lab_id IS NOT NULL AND booking_date < DATE '2024-06-15'
),
days AS (
    SELECT lab_id, first, CAST(unnest(generate_series(first, DATE '2024-06-14', INTERVAL 1 DAY)) AS DATE) AS booking_date
    FROM (SELECT lab_id, min(booking_date) AS first FROM booked GROUP BY lab_id)
),
revenue AS (
    SELECT days.lab_id, days.first, days.booking_date, CAST(100 * coalesce(sum(total_paid_amount), 0) AS HUGEINT) AS cents
    FROM days LEFT JOIN booked ON booked.lab_id = days.lab_id AND booked.booking_date = days.booking_date
    GROUP BY ALL
),
spans AS (
    SELECT this.lab_id, this.booking_date, this.cents, sum(earlier.cents) AS total, sum(earlier.cents * earlier.cents) AS squares
    FROM revenue this JOIN revenue earlier
        ON earlier.lab_id = this.lab_id AND earlier.booking_date BETWEEN this.booking_date - 28 AND this.booking_date - 1
    WHERE this.booking_date - this.first >= 28
    GROUP BY ALL
)
SELECT
    lab_id,
    booking_date,
    CAST(cents / 100 AS DECIMAL(22, 2)) AS revenue,
    CAST(total AS DOUBLE) / 2800 AS usual,
    sqrt(CAST(28 * squares - total * total AS DOUBLE)) / 2800 AS spread
FROM spans
WHERE (28 * cents - total) * (28 * cents - total) > 9 * (28 * squares - total * total)
