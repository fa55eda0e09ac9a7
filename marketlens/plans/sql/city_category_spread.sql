WITH cells AS (
    SELECT city_id, category_id, count(DISTINCT listing_id) AS n, count(deal_id) AS deals,
        count(DISTINCT listing_id) FILTER (deal_id IS NOT NULL) AS sold
    FROM listings
    LEFT JOIN view_bookings USING (listing_id)
    LEFT JOIN deals USING (booking_id)
    GROUP BY city_id, category_id
), towns AS (
    SELECT city_id, count(*) AS categories, sum(n)::BIGINT AS size, sum(deals) AS closed
    FROM cells
    GROUP BY city_id
), ranked AS (
    SELECT cells.*, (deals * size + 100 * closed) / (n + 100) AS shrunken,
        row_number() OVER (PARTITION BY city_id ORDER BY shrunken DESC, category_id) AS from_top,
        row_number() OVER (PARTITION BY city_id ORDER BY shrunken, category_id) AS from_bottom
    FROM cells
    JOIN towns USING (city_id)
), compared AS (
    SELECT towns.city_id, categories, size AS listings, 100 * closed / size AS city_pct,
        best.category_id AS best_category_id, best.n AS best_listings, best.deals AS best_deals,
        100 * best.deals / best.n AS best_pct,
        worst.category_id AS worst_category_id, worst.n AS worst_listings,
        worst.deals AS worst_deals, 100 * worst.deals / worst.n AS worst_pct,
        best.sold / best.n - worst.sold / worst.n AS ahead,
        (best.sold + worst.sold) / (best.n + worst.n) AS p
    FROM towns
    JOIN ranked AS best ON best.city_id = towns.city_id AND best.from_top = 1
    JOIN ranked AS worst ON worst.city_id = towns.city_id AND worst.from_bottom = 1
)
SELECT * EXCLUDE (ahead, p), best_pct - worst_pct AS gap_points,
    best_pct / nullif(worst_pct, 0) AS gap_ratio,
    ahead / nullif(sqrt(p * (1 - p) * (1 / best_listings + 1 / worst_listings)), 0) AS z,
    coalesce(categories * (categories - 1) * exp(-z * z / 2) / sqrt(2 * pi()) < 0.05 * z, false)
        AS significant
FROM compared
