WITH sold AS (
    SELECT *,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS deals
    FROM listings l
), segments (cut, segment, pct) AS (
    SELECT 'pet_type', pet_type,
        100 * count(*) FILTER (user_id IN (SELECT user_id FROM partner_discounts)) / count(*)
    FROM user_profiles
    WHERE has_pet_profile AND pet_type IS NOT NULL
    GROUP BY pet_type
    UNION ALL
    SELECT 'city', city_id::VARCHAR, 100 * sum(deals)::DOUBLE / count(*) FROM sold GROUP BY city_id
    UNION ALL
    SELECT 'city_category', city_id || '/' || category_id, 100 * sum(deals)::DOUBLE / count(*)
    FROM sold
    GROUP BY city_id, category_id
)
SELECT cut, first(segment ORDER BY pct DESC, segment) AS best_segment, max(pct) AS best_pct,
    first(segment ORDER BY pct, segment) AS worst_segment, min(pct) AS worst_pct,
    max(pct) - min(pct) AS gap_points, max(pct) / nullif(min(pct), 0) AS gap_ratio
FROM segments
GROUP BY cut
