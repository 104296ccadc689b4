-- Patient gender: the holder's for member id 0, otherwise the relative's.
WITH b AS (SELECT DISTINCT source, id, customer_id, family_member_id FROM bookings)
SELECT b.source, b.id, CASE WHEN b.family_member_id = 0 THEN c.gender ELSE f.gender END AS customer_gender
FROM b LEFT JOIN customers c ON c.id = b.customer_id
LEFT JOIN customer_family_members f ON f.id = b.family_member_id
