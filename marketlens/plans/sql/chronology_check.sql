SELECT count(closed_at) AS deals_checked,
    count(*) FILTER (closed_at < created_at) AS deals_before_listing
FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
