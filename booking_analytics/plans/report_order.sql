-- Published position of each report row for 2024-06-15: booking date, then id and source.
WITH b AS (SELECT DISTINCT source, id, booking_date FROM bookings
    WHERE booking_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-16')
SELECT CAST(row_number() OVER (ORDER BY booking_date, id, source) AS BIGINT) AS position, source, id, booking_date FROM b
