-- Booking date and creation time as text, to the second; NULL as ''.
SELECT DISTINCT source, id,
    coalesce(strftime(booking_date, '%Y-%m-%d'), '') AS date_text,
    coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_text
FROM bookings
