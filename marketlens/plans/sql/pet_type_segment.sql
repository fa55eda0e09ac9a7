SELECT pet_type, count(*) AS profiles,
    count(*) FILTER (user_id IN (SELECT user_id FROM partner_discounts)) AS with_discount,
    100 * avg((user_id IN (SELECT user_id FROM partner_discounts))::INT) AS discount_pct
FROM user_profiles
WHERE has_pet_profile
GROUP BY pet_type
