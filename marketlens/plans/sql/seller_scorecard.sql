WITH measured AS (
    SELECT seller_id,
        coalesce(status = 'inactive' OR (status = 'active' AND view_count <= 0), false) AS dead,
        row_number() OVER (
            PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
            ORDER BY created_at, listing_id
        ) > 1 AS is_copy,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS sold,
        (SELECT sum(deal_amount) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS turnover,
        (SELECT sum(amount_paid) FROM listing_promotions p WHERE p.listing_id = l.listing_id)
            AS spend
    FROM listings l
), sellers AS (
    SELECT seller_id, country, count(*) AS listings, count(*) FILTER (dead) AS dead_listings,
        count(*) FILTER (is_copy) AS copies, sum(sold)::BIGINT AS deals,
        coalesce(sum(turnover), 0)::DECIMAL(20, 2) AS gmv,
        coalesce(sum(spend), 0)::DECIMAL(20, 2) AS promotion_spend
    FROM measured LEFT JOIN users ON user_id = seller_id
    GROUP BY seller_id, country
)
SELECT *, rank() OVER (PARTITION BY country ORDER BY gmv DESC) AS gmv_rank
FROM sellers
