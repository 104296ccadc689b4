-- Test ids the catalogue does not know.
SELECT test_id, CAST(count(*) AS BIGINT) AS line_count,
    CAST(count(DISTINCT (source, booking_id)) AS BIGINT) AS booking_count
FROM booking_tests
WHERE test_id IS NOT NULL AND test_id NOT IN (SELECT id FROM lab_tests)
GROUP BY test_id
