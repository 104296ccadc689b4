-- Bookings and revenue for each choice among lab, city and channel, each choice grouped from the bookings themselves.
WITH b AS (
    SELECT DISTINCT source, id, lab_id, city_id, booking_by, promocode, total_admin_commission,
        fixed_admin_commission, total_paid_amount
    FROM bookings
),
r AS (SELECT lower(promocode) AS code_key, min(promocode_category) AS cat FROM promocodes GROUP BY 1),
x AS (
    SELECT b.lab_id, b.city_id, b.total_paid_amount, CASE
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'customer' THEN 'Organic Lead'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'lab' AND b.total_admin_commission = b.fixed_admin_commission THEN 'Lab Lead'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'admin' AND b.total_admin_commission = b.fixed_admin_commission THEN 'Lab Lead by Admin'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'admin' THEN 'Organic Lead by Admin'
        ELSE c.name END AS channel
    FROM b LEFT JOIN r ON r.code_key = lower(b.promocode) AND b.promocode <> ''
    LEFT JOIN promocode_categories c ON c.id = r.cat
),
choices AS (
    SELECT * FROM (VALUES (true), (false)) l(by_lab), (VALUES (true), (false)) c(by_city), (VALUES (true), (false)) h(by_channel)
)
SELECT
    by_lab,
    by_city,
    by_channel,
    CASE WHEN by_lab THEN lab_id END AS lab_id,
    CASE WHEN by_city THEN city_id END AS city_id,
    CASE WHEN by_channel THEN channel END AS channel,
    count(*) AS bookings,
    CAST(sum(total_paid_amount) AS DECIMAL(22, 2)) AS revenue
FROM x, choices
GROUP BY ALL
