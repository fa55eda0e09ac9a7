WITH marked AS (
    SELECT listing_id IN (SELECT listing_id FROM listing_moderation_logs) AS moderated FROM listings
)
SELECT count(*) AS listings, count(*) FILTER (moderated) AS moderated_listings,
    100 * avg(moderated::INT) AS coverage_pct
FROM marked
