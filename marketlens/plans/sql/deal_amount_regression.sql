SELECT category_id, count(*) AS pairs,
    CASE WHEN count(DISTINCT price) > 1 THEN regr_slope(deal_amount, price) END AS slope,
    CASE WHEN count(DISTINCT price) > 1 THEN regr_intercept(deal_amount, price) END AS intercept,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT deal_amount) > 1
        THEN regr_r2(deal_amount, price) END AS r_squared
FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
WHERE price IS NOT NULL AND deal_amount IS NOT NULL
GROUP BY category_id
