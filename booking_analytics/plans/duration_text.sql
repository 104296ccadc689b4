-- Booking time as H:MM:SS with an unpadded hour; NULL as ''.
SELECT DISTINCT source, id,
    CASE WHEN booking_time IS NULL THEN '' ELSE
        CAST(booking_time // 3600 AS VARCHAR) || ':' || lpad(CAST((booking_time % 3600) // 60 AS VARCHAR), 2, '0')
        || ':' || lpad(CAST(booking_time % 60 AS VARCHAR), 2, '0') END AS time_text
FROM bookings
