WITH income (source, amount) AS (
    SELECT 'promotion', coalesce(sum(amount_paid), 0) FROM listing_promotions
    UNION ALL SELECT 'booking_fee', coalesce(sum(booking_fee), 0) FROM view_bookings
)
SELECT coalesce(source, 'total') AS source, sum(amount)::DECIMAL(20, 2) AS amount,
    100 * sum(amount)::DOUBLE / nullif((SELECT sum(amount) FROM income), 0) AS share_pct
FROM income
GROUP BY ROLLUP (income.source)
