-- Data rows written by a refresh for 2024-06-15.
SELECT CAST(count(*) AS BIGINT) AS rows_written FROM (
    SELECT DISTINCT source, id FROM bookings
    WHERE booking_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-16'
)
