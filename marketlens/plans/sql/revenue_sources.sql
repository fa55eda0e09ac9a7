SELECT 'promotion' AS source, coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS amount,
    count(amount_paid) AS payments
FROM listing_promotions
UNION ALL
SELECT 'booking_fee', coalesce(sum(booking_fee), 0)::DECIMAL(20, 2), count(booking_fee)
FROM view_bookings
UNION ALL
SELECT 'gmv', coalesce(sum(deal_amount), 0)::DECIMAL(20, 2), count(deal_amount)
FROM deals
