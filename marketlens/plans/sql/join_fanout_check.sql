WITH chained AS (
    SELECT listing_id, count(*) AS n
    FROM listings
    LEFT JOIN view_bookings USING (listing_id)
    LEFT JOIN deals USING (booking_id)
    LEFT JOIN listing_promotions USING (listing_id)
    GROUP BY listing_id
)
SELECT count(*) AS listings, coalesce(sum(n), 0)::BIGINT AS joined_rows,
    count(*) FILTER (n > 1) AS fanned_listings, coalesce(max(n), 0) AS max_rows_per_listing,
    coalesce(sum(n), 0) = count(*) AS counts_match
FROM chained
