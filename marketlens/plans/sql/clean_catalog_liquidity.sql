WITH measured AS (
    SELECT city_id,
        coalesce(status = 'inactive' OR (status = 'active' AND view_count <= 0), false) AS dead,
        row_number() OVER (
            PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
            ORDER BY created_at, listing_id
        ) > 1 AS is_copy,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS sold
    FROM listings l
)
SELECT city_id, count(*) AS listings, sum(sold)::BIGINT AS deals, 100 * avg(sold) AS liquidity_pct,
    count(*) FILTER (NOT dead AND NOT is_copy) AS clean_listings,
    coalesce(sum(sold) FILTER (NOT dead AND NOT is_copy), 0)::BIGINT AS clean_deals,
    100 * avg(sold) FILTER (NOT dead AND NOT is_copy) AS clean_liquidity_pct
FROM measured
GROUP BY city_id
