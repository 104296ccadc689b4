-- Booking report for run date 2024-06-15, written join-then-group in DuckDB:
-- every lookup is joined to the in-window bookings first, then each booking is
-- collapsed to one row. Used by the tests as an independent check.
WITH b AS (
    SELECT DISTINCT * FROM bookings
    WHERE booking_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-15' + INTERVAL 1 DAY
),
promo AS (
    SELECT lower(promocode) AS code_key, min(promocode_category) AS cat
    FROM promocodes GROUP BY lower(promocode)
),
joined AS (
    SELECT b.*,
        c.mobile_number AS h_mobile, c.gender AS h_gender, c.dob AS h_dob,
        c.first_name || ' ' || c.last_name AS h_name,
        f.gender AS r_gender, f.dob AS r_dob, f.first_name || ' ' || f.last_name AS r_name,
        a.pincode AS a_pincode, a.complete_address AS a_address,
        l.name AS l_name, ci.name AS ci_name,
        p.first_name || ' ' || p.last_name AS p_name,
        m.first_name || ' ' || m.last_name AS m_name,
        pr.cat AS cat, pc.name AS cat_name,
        coalesce(t.title, t.master_name) AS test_name,
        CASE WHEN t.title IS NULL THEN t.master_type ELSE t.type END AS test_type
    FROM b
    LEFT JOIN booking_tests bt ON bt.source = b.source AND bt.booking_id = b.id
    LEFT JOIN lab_tests t ON t.id = bt.test_id
    LEFT JOIN promo pr ON pr.code_key = lower(b.promocode) AND b.promocode <> ''
    LEFT JOIN promocode_categories pc ON pc.id = pr.cat
    LEFT JOIN phlebos p ON p.id = b.phlebo_id
    LEFT JOIN cities ci ON ci.id = b.city_id
    LEFT JOIN customers c ON c.id = b.customer_id
    LEFT JOIN customer_family_members f ON f.id = b.family_member_id
    LEFT JOIN customer_addresses a ON a.id = b.address_id
    LEFT JOIN labs l ON l.id = b.lab_id
    LEFT JOIN manages m ON m.id = b.booking_by_id
),
names AS (
    SELECT source, id, min(test_name) AS v FROM joined
    WHERE test_name IS NOT NULL GROUP BY source, id, lower(test_name)
),
types AS (
    SELECT source, id, min(test_type) AS v FROM joined
    WHERE test_type IS NOT NULL GROUP BY source, id, lower(test_type)
),
name_lists AS (
    SELECT source, id, string_agg(v, ', ' ORDER BY v) AS tests FROM names GROUP BY source, id
),
type_lists AS (
    SELECT source, id, string_agg(v, ', ' ORDER BY v) AS tests_type FROM types GROUP BY source, id
),
one AS (
    SELECT DISTINCT source, id, booking_date, booking_time, created_at, customer_id, family_member_id,
        booking_by, booking_admin_type, booking_tracking_id, status, booking_status, promocode,
        booking_note, total_admin_commission, fixed_admin_commission, total_actual_amount,
        discount_amount, promocode_discount_amount, redeem_coin, total_paid_amount,
        h_mobile, h_gender, h_dob, h_name, r_gender, r_dob, r_name, a_pincode, a_address,
        l_name, ci_name, p_name, m_name, cat, cat_name
    FROM joined
),
patient AS (
    SELECT one.*,
        CASE WHEN family_member_id = 0 THEN h_gender ELSE r_gender END AS pt_gender,
        CASE WHEN family_member_id = 0 THEN h_dob ELSE r_dob END AS pt_dob,
        CASE WHEN family_member_id = 0 THEN h_name ELSE r_name END AS pt_name,
        ((booking_time // 1800) * 30) AS slot_start
    FROM one
)
SELECT
    p.id, p.booking_date, p.booking_time, p.created_at,
    lpad(CAST(slot_start // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(slot_start % 60 AS VARCHAR), 2, '0')
        || ' - ' || lpad(CAST((slot_start + 30) // 60 AS VARCHAR), 2, '0') || ':'
        || lpad(CAST((slot_start + 30) % 60 AS VARCHAR), 2, '0') AS slot,
    h_mobile AS mobile_number,
    pt_gender AS customer_gender,
    CAST(CASE
        WHEN pt_dob IS NULL THEN NULL
        WHEN pt_dob <= DATE '2024-06-15' THEN
            2024 - year(pt_dob) - CASE WHEN (6, 15) < (month(pt_dob), day(pt_dob)) THEN 1 ELSE 0 END
        ELSE -(year(pt_dob) - 2024 - CASE WHEN (month(pt_dob), day(pt_dob)) < (6, 15) THEN 1 ELSE 0 END)
    END AS BIGINT) AS customer_age,
    booking_by,
    m_name AS created_by_name,
    CASE booking_admin_type WHEN 1 THEN 'P1 - Platform New' WHEN 2 THEN 'P2 - Platform Repeat'
        WHEN 3 THEN 'L1 - Lab New' WHEN 4 THEN 'L2 - Lab Repeat' WHEN 5 THEN 'C - Corporate Lead' END
        AS customer_type,
    CASE booking_tracking_id WHEN 1 THEN 'Order Placed' WHEN 2 THEN 'Phlebotomist Assigned'
        WHEN 3 THEN 'Phlebotomist On The Way' WHEN 4 THEN 'Phlebotomist Reached at Destination'
        WHEN 5 THEN 'Phlebotomist Collection Received' WHEN 6 THEN 'Phlebotomist Sample Submitted'
        WHEN 7 THEN 'Reports Preparing' WHEN 8 THEN 'Reports Submitted' WHEN 9 THEN 'Order Completed' END
        AS booking_stage,
    status, booking_status, promocode,
    CASE
        WHEN cat IS NULL AND lower(booking_by) = 'customer' THEN 'Organic Lead'
        WHEN cat IS NULL AND lower(booking_by) = 'lab' AND total_admin_commission = fixed_admin_commission THEN 'Lab Lead'
        WHEN cat IS NULL AND lower(booking_by) = 'admin' AND total_admin_commission = fixed_admin_commission THEN 'Lab Lead by Admin'
        WHEN cat IS NULL AND lower(booking_by) = 'admin' THEN 'Organic Lead by Admin'
        ELSE cat_name
    END AS channel,
    l_name AS lab_name,
    ci_name AS city_name,
    nl.tests,
    tl.tests_type,
    p_name AS phlebo_name,
    a_pincode AS pincode,
    a_address AS complete_address,
    pt_name AS customer_name,
    booking_note,
    total_actual_amount,
    discount_amount,
    total_actual_amount - discount_amount AS lab_mrp,
    promocode_discount_amount,
    redeem_coin,
    total_paid_amount
FROM patient p
LEFT JOIN name_lists nl ON nl.source = p.source AND nl.id = p.id
LEFT JOIN type_lists tl ON tl.source = p.source AND tl.id = p.id
