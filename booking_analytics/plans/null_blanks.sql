-- Promocode, note and discount as text with NULL as ''.
SELECT DISTINCT source, id,
    coalesce(promocode, '') AS promocode_text,
    coalesce(booking_note, '') AS note_text,
    coalesce(CAST(discount_amount AS VARCHAR), '') AS discount_text
FROM bookings
