-- Bookings and revenue per day and channel.
WITH b AS (
    SELECT DISTINCT source, id, booking_date, booking_by, promocode, total_admin_commission,
        fixed_admin_commission, total_paid_amount
    FROM bookings WHERE booking_date IS NOT NULL
),
r AS (SELECT lower(promocode) AS code_key, min(promocode_category) AS cat FROM promocodes GROUP BY 1),
x AS (
    SELECT b.*, CASE
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'customer' THEN 'Organic Lead'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'lab' AND b.total_admin_commission = b.fixed_admin_commission THEN 'Lab Lead'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'admin' AND b.total_admin_commission = b.fixed_admin_commission THEN 'Lab Lead by Admin'
        WHEN r.cat IS NULL AND lower(b.booking_by) = 'admin' THEN 'Organic Lead by Admin'
        ELSE c.name END AS channel
    FROM b LEFT JOIN r ON r.code_key = lower(b.promocode) AND b.promocode <> ''
    LEFT JOIN promocode_categories c ON c.id = r.cat
)
SELECT booking_date, channel, CAST(count(*) AS BIGINT) AS bookings, sum(total_paid_amount) AS revenue
FROM x GROUP BY ALL
