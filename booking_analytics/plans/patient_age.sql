-- Patient age in completed years at 2024-06-15 (negative when born after it).
WITH b AS (SELECT DISTINCT source, id, customer_id, family_member_id FROM bookings),
p AS (
    SELECT b.source, b.id, CASE WHEN b.family_member_id = 0 THEN c.dob ELSE f.dob END AS dob
    FROM b LEFT JOIN customers c ON c.id = b.customer_id
    LEFT JOIN customer_family_members f ON f.id = b.family_member_id
)
SELECT source, id, CAST(CASE
    WHEN dob IS NULL THEN NULL
    WHEN dob <= DATE '2024-06-15' THEN
        2024 - year(dob) - CASE WHEN (6, 15) < (month(dob), day(dob)) THEN 1 ELSE 0 END
    ELSE -(year(dob) - 2024 - CASE WHEN (month(dob), day(dob)) < (6, 15) THEN 1 ELSE 0 END)
END AS BIGINT) AS customer_age
FROM p
