WITH RECURSIVE texts (listing_id, field, body) AS (
    SELECT listing_id, 1, lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
    FROM listings
    UNION ALL
    SELECT listing_id, 2, lower(trim(regexp_replace(description, '[[:space:]]+', ' ', 'g'), ' '))
    FROM listings
), spokes AS (
    SELECT listing_id, min(listing_id) OVER (PARTITION BY field, body) AS hub
    FROM texts
    WHERE body <> ''
), links (a, b) AS (
    SELECT listing_id, hub FROM spokes UNION SELECT hub, listing_id FROM spokes
), reached (listing_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = listing_id WHERE origin < b
), members AS (
    SELECT listing_id, min(origin) AS component FROM reached GROUP BY listing_id
), sources AS (
    SELECT component, first(listing_id ORDER BY created_at, listing_id) AS source_id,
        count(*) AS group_size, count(DISTINCT seller_id) AS group_sellers
    FROM members JOIN listings USING (listing_id)
    GROUP BY component
)
SELECT listing_id, source_id, group_size, group_sellers
FROM members JOIN sources USING (component)
WHERE group_size > 1
