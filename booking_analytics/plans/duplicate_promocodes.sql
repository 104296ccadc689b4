-- Codes held by two or more rows when case is ignored.
SELECT lower(promocode) AS code_key, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT promocode_category) AS BIGINT) AS category_count,
    string_agg(DISTINCT promocode, ' | ' ORDER BY promocode) AS spellings
FROM promocodes GROUP BY 1 HAVING count(*) >= 2
