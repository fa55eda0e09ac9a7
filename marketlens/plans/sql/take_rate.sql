WITH totals AS (
    SELECT (SELECT coalesce(sum(amount_paid), 0) FROM listing_promotions)
            + (SELECT coalesce(sum(booking_fee), 0) FROM view_bookings) AS income,
        (SELECT coalesce(sum(deal_amount), 0) FROM deals) AS turnover
)
SELECT income::DECIMAL(20, 2) AS revenue, turnover::DECIMAL(20, 2) AS gmv,
    100 * income::DOUBLE / nullif(turnover, 0) AS take_rate_pct
FROM totals
