SELECT count(*) AS pairs,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT deal_amount) > 1
        THEN corr(deal_amount, price) END AS correlation
FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
WHERE price IS NOT NULL AND deal_amount IS NOT NULL
