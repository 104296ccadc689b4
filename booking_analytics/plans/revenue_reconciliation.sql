-- Bookings whose stored revenue is not their amount less all discounts (never below 0).
WITH b AS (
    SELECT DISTINCT source, id, booking_date, lab_id, total_paid_amount,
        CASE WHEN total_actual_amount IS NOT NULL THEN CAST(greatest(total_actual_amount - coalesce(discount_amount, 0)
            - coalesce(promocode_discount_amount, 0) - coalesce(redeem_coin, 0), 0) AS DECIMAL(15, 2)) END AS expected_revenue
    FROM bookings
)
SELECT *, CAST(total_paid_amount - expected_revenue AS DECIMAL(16, 2)) AS difference
FROM b WHERE total_paid_amount IS DISTINCT FROM expected_revenue
