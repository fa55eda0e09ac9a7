WITH present AS (
    SELECT seller_id, date_trunc('month', created_at)::DATE AS listing_month,
        bool_or(listing_id IN (
            SELECT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL
        )) AS paid
    FROM listings
    GROUP BY 1, 2
)
SELECT p.listing_month, p.paid, count(*) AS sellers,
    count(*) FILTER (n.seller_id IS NULL) AS churned_sellers,
    100 * avg((n.seller_id IS NULL)::INT) AS churn_pct
FROM present p
LEFT JOIN present n
    ON n.seller_id = p.seller_id AND n.listing_month = p.listing_month + INTERVAL 1 MONTH
WHERE p.listing_month + INTERVAL 2 MONTH <= (SELECT max(listing_month) FROM present)
GROUP BY p.listing_month, p.paid
