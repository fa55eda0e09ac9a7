WITH people AS (
    SELECT user_id, country,
        user_id IN (SELECT user_id FROM user_profiles WHERE has_pet_profile) AS is_owner
    FROM users
), takers AS (
    SELECT partner_name, country, user_id, is_owner, count(*) AS n
    FROM partner_discounts JOIN people USING (user_id)
    GROUP BY ALL
), reach AS (
    SELECT partner_name, country, sum(n)::BIGINT AS uses, count(*) AS users,
        count(*) FILTER (n >= 2) AS repeat_users, count(*) FILTER (is_owner) AS owners
    FROM takers
    GROUP BY partner_name, country
)
SELECT *, 100 * owners::DOUBLE / nullif(
    (SELECT count(*) FROM people p WHERE p.country = r.country AND is_owner), 0
) AS owner_reach_pct
FROM reach r
