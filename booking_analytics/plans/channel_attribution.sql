-- Marketing channel of each booking.
WITH b AS (SELECT DISTINCT source, id, booking_by, promocode, total_admin_commission, fixed_admin_commission FROM bookings),
r AS (SELECT lower(promocode) AS code_key, min(promocode_category) AS cat FROM promocodes GROUP BY 1),
x AS (
    SELECT b.*, r.cat, c.name AS cat_name, lower(b.booking_by) AS by_kind,
        b.total_admin_commission = b.fixed_admin_commission AS eq
    FROM b LEFT JOIN r ON r.code_key = lower(b.promocode) AND b.promocode <> ''
    LEFT JOIN promocode_categories c ON c.id = r.cat
)
SELECT source, id, CASE
    WHEN cat IS NULL AND by_kind = 'customer' THEN 'Organic Lead'
    WHEN cat IS NULL AND by_kind = 'lab' AND eq THEN 'Lab Lead'
    WHEN cat IS NULL AND by_kind = 'admin' AND eq THEN 'Lab Lead by Admin'
    WHEN cat IS NULL AND by_kind = 'admin' THEN 'Organic Lead by Admin'
    ELSE cat_name END AS channel
FROM x
