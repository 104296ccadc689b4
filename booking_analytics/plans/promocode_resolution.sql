-- One category per case-folded promotion code: the smallest non-NULL one.
WITH r AS (SELECT lower(promocode) AS code_key, min(promocode_category) AS cat FROM promocodes GROUP BY 1)
SELECT r.code_key, r.cat AS promocode_category, c.name AS category_name
FROM r LEFT JOIN promocode_categories c ON c.id = r.cat
