WITH measured AS (
    SELECT
        row_number() OVER (
            PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
            ORDER BY created_at, listing_id
        ) > 1 AS is_copy,
        (SELECT count(DISTINCT log_id) FROM listing_moderation_logs m
            WHERE m.listing_id = l.listing_id) AS n
    FROM listings l
)
SELECT is_copy, count(*) AS listings, count(*) FILTER (n > 0) AS complained_listings,
    sum(n)::BIGINT AS complaints, 100 * avg((n > 0)::INT) AS complained_pct
FROM measured
GROUP BY is_copy
