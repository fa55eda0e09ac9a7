WITH steps (user_id, step_no, event_type, event_ts) AS (
    SELECT user_id, 1, 'user_registered', registered_at FROM users
    UNION ALL
    SELECT user_id, 2, 'pet_profile_created', updated_at FROM user_profiles
    WHERE has_pet_profile
        AND profile_id IN (SELECT min(profile_id) FROM user_profiles GROUP BY user_id)
    UNION ALL
    SELECT user_id, 3, 'partner_discount_used', used_at FROM partner_discounts
    WHERE discount_id IN (SELECT min(discount_id) FROM partner_discounts GROUP BY user_id)
)
SELECT row_number() OVER (ORDER BY user_id, step_no) AS event_id, user_id, event_type, event_ts
FROM steps
WHERE user_id IN (SELECT user_id FROM users)
