SELECT has_pet_profile, count(*) AS profiles,
    avg((user_id IN (SELECT buyer_id FROM view_bookings))::INT) AS buyer_share,
    avg((user_id IN (SELECT seller_id FROM listings))::INT) AS seller_share
FROM user_profiles
GROUP BY has_pet_profile
