-- Each deal with its booking; deals without one are left out.
CREATE OR REPLACE TEMPORARY VIEW booked_deals AS
SELECT buyer_id, listing_id, deal_amount
FROM deals
JOIN view_bookings USING (booking_id);

-- A repeat buyer has deals on at least two different listings.
WITH buyers AS (
    SELECT buyer_id, min(listing_id) < max(listing_id) AS repeats,
        count(*) AS deals, sum(deal_amount) AS gmv
    FROM booked_deals
    GROUP BY buyer_id
)
SELECT country, count(buyer_id) AS buyers, count_if(repeats) AS repeat_buyers,
    sum(deals) AS deals,
    CAST(coalesce(sum(gmv), 0) AS DECIMAL(20, 2)) AS gmv,
    CAST(coalesce(sum(gmv) FILTER (WHERE repeats), 0) AS DECIMAL(20, 2)) AS repeat_gmv
FROM buyers
LEFT JOIN users ON user_id = buyer_id
GROUP BY country;
