-- Bookings whose relative or address belongs to another holder.
WITH b AS (SELECT DISTINCT source, id, customer_id, family_member_id, address_id FROM bookings WHERE customer_id IS NOT NULL),
x AS (
    SELECT b.source, b.id, b.customer_id,
        coalesce(b.family_member_id <> 0 AND f.customer_id <> b.customer_id, false) AS member_mismatch,
        coalesce(a.customer_id <> b.customer_id, false) AS address_mismatch
    FROM b LEFT JOIN customer_family_members f ON f.id = b.family_member_id
    LEFT JOIN customer_addresses a ON a.id = b.address_id
)
SELECT * FROM x WHERE member_mismatch OR address_mismatch
