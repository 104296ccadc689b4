-- Bookings with no lines in their own source, or none that yields a test name.
WITH b AS (SELECT DISTINCT source, id, booking_date FROM bookings),
s AS (
    SELECT bt.source, bt.booking_id AS id, count(*) AS n, bool_or(t.title IS NOT NULL OR t.master_name IS NOT NULL) AS resolves
    FROM booking_tests bt LEFT JOIN lab_tests t ON t.id = bt.test_id GROUP BY 1, 2
)
SELECT b.source, b.id, b.booking_date, s.n IS NOT NULL AS has_lines
FROM b LEFT JOIN s USING (source, id)
WHERE s.n IS NULL OR NOT s.resolves
