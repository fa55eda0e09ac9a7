WITH charges (source, charge_id, original_id, listing_id, charged_at, amount) AS (
    SELECT 'promotion', promo_id,
        min(promo_id) OVER (PARTITION BY listing_id, promo_type, purchased_at, amount_paid),
        listing_id, purchased_at, amount_paid
    FROM listing_promotions
    UNION ALL
    SELECT 'booking_fee', booking_id,
        min(booking_id) OVER (PARTITION BY listing_id, buyer_id, booked_at, booking_fee),
        listing_id, booked_at, booking_fee
    FROM view_bookings
)
SELECT * FROM charges WHERE charge_id <> original_id AND charged_at IS NOT NULL AND amount > 0
