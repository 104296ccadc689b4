-- Ids in both sources by the status of their two copies.
WITH b AS (SELECT DISTINCT source, id, lower(trim(status)) AS status FROM bookings)
SELECT h.status AS history_status, l.status AS live_status, count(*) AS ids
FROM b h JOIN b l ON l.id = h.id AND l.source = 'live'
WHERE h.source = 'history'
GROUP BY h.status, l.status
