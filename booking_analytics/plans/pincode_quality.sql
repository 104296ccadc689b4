-- Addresses whose pincode is not six digits, with distinct bookings using them.
WITH a AS (
    SELECT id AS address_id, customer_id, pincode, CASE
        WHEN pincode IS NULL OR trim(pincode) = '' THEN 'missing'
        WHEN regexp_full_match(pincode, '[0-9]{6}') THEN NULL
        WHEN regexp_full_match(replace(pincode, ' ', ''), '[0-9]{6}') THEN 'inner_space'
        WHEN regexp_full_match(pincode, '[0-9]{5}') THEN 'five_digits'
        ELSE 'other' END AS problem
    FROM customer_addresses
),
u AS (SELECT address_id, count(*) AS n FROM (SELECT DISTINCT source, id, address_id FROM bookings WHERE address_id IS NOT NULL) GROUP BY 1)
SELECT a.address_id, a.customer_id, a.pincode, a.problem, CAST(coalesce(u.n, 0) AS BIGINT) AS bookings
FROM a LEFT JOIN u USING (address_id) WHERE a.problem IS NOT NULL
