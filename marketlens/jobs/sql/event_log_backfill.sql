WITH implied (user_id, event_type, event_ts) AS (
    SELECT user_id, 'user_registered', registered_at FROM users
    UNION ALL
    SELECT user_id, 'pet_profile_created', min(updated_at)
    FROM user_profiles WHERE has_pet_profile GROUP BY user_id
    UNION ALL
    SELECT user_id, 'partner_discount_used', min(used_at) FROM partner_discounts GROUP BY user_id
)
SELECT *,
    (SELECT least(coalesce(min(event_id), 0), 0) FROM clickstream_events)
        - row_number() OVER (ORDER BY user_id, event_type) AS event_id
FROM implied
SEMI JOIN users USING (user_id)
ANTI JOIN clickstream_events USING (user_id, event_type)
WHERE event_ts IS NOT NULL
