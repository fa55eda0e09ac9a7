WITH bought AS (
    SELECT buyer_id, deal_amount,
        count(DISTINCT listing_id) OVER (PARTITION BY buyer_id) >= 2 AS repeats
    FROM deals
    JOIN view_bookings USING (booking_id)
)
SELECT country, count(DISTINCT buyer_id) AS buyers,
    count(DISTINCT buyer_id) FILTER (repeats) AS repeat_buyers, count(*) AS deals,
    coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv,
    coalesce(sum(deal_amount) FILTER (repeats), 0)::DECIMAL(20, 2) AS repeat_gmv
FROM bought
LEFT JOIN users ON user_id = buyer_id
GROUP BY country
