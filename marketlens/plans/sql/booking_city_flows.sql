WITH flows AS (
    SELECT u.city_id AS buyer_city_id, l.city_id AS listing_city_id,
        u.city_id = l.city_id AS is_local,
        count(DISTINCT b.booking_id) AS bookings,
        count(DISTINCT b.booking_id) FILTER (b.status = 'cancelled') AS cancelled,
        count(deal_id) AS deals,
        coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv
    FROM view_bookings b
    JOIN users u ON u.user_id = b.buyer_id
    JOIN listings l USING (listing_id)
    LEFT JOIN deals d USING (booking_id)
    GROUP BY u.city_id, l.city_id
)
SELECT *, 100 * bookings::DOUBLE / sum(bookings) OVER (PARTITION BY buyer_city_id) AS share_pct
FROM flows
