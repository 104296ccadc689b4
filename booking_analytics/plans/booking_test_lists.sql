-- Distinct test names and types of each booking, case-folded, binary-sorted.
WITH b AS (SELECT DISTINCT source, id FROM bookings),
l AS (
    SELECT bt.source, bt.booking_id AS id, coalesce(t.title, t.master_name) AS n,
        CASE WHEN t.title IS NULL THEN t.master_type ELSE t.type END AS ty
    FROM booking_tests bt JOIN lab_tests t ON t.id = bt.test_id
),
n AS (SELECT source, id, min(n) AS v FROM l WHERE n IS NOT NULL GROUP BY source, id, lower(n)),
ty AS (SELECT source, id, min(ty) AS v FROM l WHERE ty IS NOT NULL GROUP BY source, id, lower(ty)),
nl AS (SELECT source, id, string_agg(v, ', ' ORDER BY v) AS tests FROM n GROUP BY source, id),
tl AS (SELECT source, id, string_agg(v, ', ' ORDER BY v) AS tests_type FROM ty GROUP BY source, id)
SELECT b.source, b.id, nl.tests, tl.tests_type
FROM b LEFT JOIN nl ON nl.source = b.source AND nl.id = b.id
LEFT JOIN tl ON tl.source = b.source AND tl.id = b.id
