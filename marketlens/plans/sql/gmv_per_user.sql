SELECT user_id, country, coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv
FROM users
LEFT JOIN listings ON seller_id = user_id
LEFT JOIN view_bookings USING (listing_id)
LEFT JOIN deals USING (booking_id)
GROUP BY user_id, country
