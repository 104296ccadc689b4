-- Total, distinct and repeated rows per table and source.
SELECT 'bookings' AS table_name, source, CAST(count(*) AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bookings d WHERE d.source IS NOT DISTINCT FROM b.source)) AS BIGINT) AS distinct_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings d WHERE d.source IS NOT DISTINCT FROM b.source)) AS BIGINT) AS repeated_rows
FROM bookings b GROUP BY source
UNION ALL
SELECT 'booking_tests', source, CAST(count(*) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM booking_tests d WHERE d.source IS NOT DISTINCT FROM b.source)) AS BIGINT),
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM booking_tests d WHERE d.source IS NOT DISTINCT FROM b.source)) AS BIGINT)
FROM booking_tests b GROUP BY source
