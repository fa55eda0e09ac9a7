WITH totals AS (
    SELECT coalesce(sum(booking_fee) FILTER (status = 'confirmed'), 0) AS confirmed,
        coalesce(sum(booking_fee) FILTER (status = 'cancelled'), 0) AS cancelled,
        coalesce(sum(booking_fee) FILTER (
            status IS NULL OR status NOT IN ('confirmed', 'cancelled')
        ), 0) AS other,
        (SELECT coalesce(sum(amount_paid), 0) FROM listing_promotions) AS promotion,
        (SELECT coalesce(sum(deal_amount), 0) FROM deals) AS turnover
    FROM view_bookings
)
SELECT confirmed::DECIMAL(20, 2) AS confirmed_fees, cancelled::DECIMAL(20, 2) AS cancelled_fees,
    other::DECIMAL(20, 2) AS other_fees, promotion::DECIMAL(20, 2) AS promotion_revenue,
    turnover::DECIMAL(20, 2) AS gmv, (promotion + confirmed)::DECIMAL(20, 2) AS realized_revenue,
    100 * (promotion + confirmed + cancelled + other)::DOUBLE / nullif(turnover, 0)
        AS accrued_take_pct,
    100 * (promotion + confirmed)::DOUBLE / nullif(turnover, 0) AS realized_take_pct
FROM totals
