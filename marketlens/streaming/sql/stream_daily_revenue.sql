WITH entries (happened_at, promotion, fee, confirmed_fee, turnover) AS (
    SELECT purchased_at, amount_paid, NULL, NULL, NULL FROM listing_promotions
    UNION ALL
    SELECT booked_at, NULL, booking_fee, CASE WHEN status = 'confirmed' THEN booking_fee END, NULL
    FROM view_bookings
    UNION ALL
    SELECT closed_at, NULL, NULL, NULL, deal_amount FROM deals
)
SELECT happened_at::DATE AS revenue_date,
    coalesce(sum(promotion), 0)::DECIMAL(20, 2) AS promotion_revenue,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS accrued_fees,
    coalesce(sum(confirmed_fee), 0)::DECIMAL(20, 2) AS confirmed_fees,
    coalesce(sum(turnover), 0)::DECIMAL(20, 2) AS gmv,
    100 * (promotion_revenue + accrued_fees)::DOUBLE / nullif(gmv, 0) AS take_rate_pct
FROM entries
GROUP BY 1
