-- The stages that each user reached.
SELECT user_id, bool_or(behavior_type = 'pv') AS has_pv,
       bool_or(behavior_type IN ('fav', 'cart')) AS has_fav_cart,
       bool_or(behavior_type = 'buy') AS has_buy
FROM valid_rows GROUP BY ALL
