WITH markets AS (
    SELECT country, count(DISTINCT user_id) AS users, count(DISTINCT l.listing_id) AS listings,
        count(DISTINCT b.booking_id) AS bookings, count(deal_id) AS deals,
        coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv
    FROM users u
    LEFT JOIN listings l ON l.seller_id = u.user_id
    LEFT JOIN view_bookings b USING (listing_id)
    LEFT JOIN deals d USING (booking_id)
    GROUP BY country
)
SELECT *, listings / users AS listings_per_user, 100 * deals / listings AS deal_pct,
    gmv::DOUBLE / nullif(deals, 0) AS average_check, gmv::DOUBLE / users AS gmv_per_user
FROM markets
WHERE listings > 0
