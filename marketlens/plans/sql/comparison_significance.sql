WITH people AS (
    SELECT user_id IN (SELECT user_id FROM user_profiles WHERE has_pet_profile) AS is_owner,
        user_id IN (SELECT buyer_id FROM view_bookings) AS buyer,
        user_id IN (SELECT seller_id FROM listings) AS seller
    FROM users
), offers AS (
    SELECT listing_id IN (
            SELECT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL
        ) AS paid,
        listing_id IN (SELECT listing_id FROM view_bookings) AS booked,
        row_number() OVER (
            PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
            ORDER BY created_at, listing_id
        ) > 1 AS is_copy,
        listing_id IN (SELECT listing_id FROM listing_moderation_logs) AS reported
    FROM listings
), units (question, in_group, hit) AS (
    SELECT 'owners_buy', is_owner, buyer FROM people
    UNION ALL SELECT 'owners_sell', is_owner, seller FROM people
    UNION ALL SELECT 'promoted_are_booked', paid, booked FROM offers
    UNION ALL SELECT 'copies_are_reported', is_copy, reported FROM offers
), questions (question) AS (
    VALUES ('owners_buy'), ('owners_sell'), ('promoted_are_booked'), ('copies_are_reported')
)
SELECT question,
    count(*) FILTER (in_group) AS group_size, count(*) FILTER (in_group AND hit) AS group_hits,
    count(*) FILTER (NOT in_group) AS rest_size,
    count(*) FILTER (NOT in_group AND hit) AS rest_hits,
    avg(hit::INT) FILTER (in_group) AS group_rate, avg(hit::INT) FILTER (NOT in_group) AS rest_rate,
    (group_rate - rest_rate) / nullif(
        sqrt(var_pop(hit::INT) * (1 / nullif(group_size, 0) + 1 / nullif(rest_size, 0))), 0
    ) AS z,
    coalesce(abs(z) > 1.96, false) AS significant
FROM questions LEFT JOIN units USING (question)
GROUP BY question
