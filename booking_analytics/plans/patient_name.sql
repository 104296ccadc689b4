-- Patient's first name, a space and last name; NULL if either part is NULL.
WITH b AS (SELECT DISTINCT source, id, customer_id, family_member_id FROM bookings)
SELECT b.source, b.id,
    CASE WHEN b.family_member_id = 0 THEN c.first_name || ' ' || c.last_name
         ELSE f.first_name || ' ' || f.last_name END AS customer_name
FROM b LEFT JOIN customers c ON c.id = b.customer_id
LEFT JOIN customer_family_members f ON f.id = b.family_member_id
