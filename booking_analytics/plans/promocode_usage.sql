-- Use of each typed promotion code.
WITH b AS (
    SELECT DISTINCT source, id, promocode, promocode_discount_amount FROM bookings
    WHERE promocode IS NOT NULL AND promocode <> ''
),
r AS (SELECT lower(promocode) AS code_key, min(promocode_category) AS cat FROM promocodes GROUP BY 1),
u AS (SELECT lower(promocode) AS code_key, count(*) AS bookings, sum(promocode_discount_amount) AS discount FROM b GROUP BY 1)
SELECT u.code_key, CAST(u.bookings AS BIGINT) AS bookings, r.code_key IS NOT NULL AS known, c.name AS category_name, u.discount
FROM u LEFT JOIN r ON r.code_key = u.code_key LEFT JOIN promocode_categories c ON c.id = r.cat
