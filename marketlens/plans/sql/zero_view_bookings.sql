SELECT listing_id, seller_id, l.status, count(*) AS bookings
FROM listings l JOIN view_bookings USING (listing_id)
WHERE view_count = 0
GROUP BY ALL
