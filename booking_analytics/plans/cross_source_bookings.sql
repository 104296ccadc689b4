-- Ids in both sources with their two copies side by side.
WITH b AS (SELECT DISTINCT source, id, status, booking_tracking_id, phlebo_id, booking_date FROM bookings),
l AS (
    SELECT bt.source, bt.booking_id AS id, coalesce(t.title, t.master_name) AS n
    FROM booking_tests bt JOIN lab_tests t ON t.id = bt.test_id
),
n AS (SELECT source, id, min(n) AS v FROM l WHERE n IS NOT NULL GROUP BY source, id, lower(n)),
nl AS (SELECT source, id, string_agg(v, ', ' ORDER BY v) AS tests FROM n GROUP BY source, id),
lv AS (SELECT b.*, nl.tests FROM b LEFT JOIN nl USING (source, id) WHERE b.source = 'live'),
hi AS (SELECT b.*, nl.tests FROM b LEFT JOIN nl USING (source, id) WHERE b.source = 'history')
SELECT lv.id, lv.status AS live_status, hi.status AS history_status,
    lv.booking_tracking_id AS live_tracking_id, hi.booking_tracking_id AS history_tracking_id,
    lv.phlebo_id AS live_phlebo_id, hi.phlebo_id AS history_phlebo_id,
    lv.tests AS live_tests, hi.tests AS history_tests,
    coalesce(lv.booking_date = hi.booking_date, false) AS same_date
FROM lv JOIN hi ON lv.id = hi.id
