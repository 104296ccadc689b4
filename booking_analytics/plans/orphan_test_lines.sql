-- Lines whose booking is absent from their own source.
WITH c AS (SELECT source, booking_id, count(*) AS line_count FROM booking_tests GROUP BY 1, 2)
SELECT c.source, c.booking_id, CAST(c.line_count AS BIGINT) AS line_count,
    EXISTS (SELECT 1 FROM bookings b WHERE b.id = c.booking_id AND b.source <> c.source) AS in_other_source
FROM c
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.id = c.booking_id AND b.source = c.source)
