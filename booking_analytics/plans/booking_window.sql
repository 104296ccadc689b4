-- In-window bookings of both sources for run date 2024-06-15.
SELECT DISTINCT source, id, booking_date FROM bookings
WHERE booking_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-16'
