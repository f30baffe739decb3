-- The five items that share most sessions with each item.
WITH viewed AS (
    SELECT DISTINCT session_no, item_id FROM bot_free
    WHERE behavior_type = 'pv' AND item_id IS NOT NULL
)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT
           AS neighbor_rank,
       b.item_id AS other_item_id, count(*) AS shared_sessions
FROM viewed a JOIN viewed b ON a.session_no = b.session_no AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY neighbor_rank <= 5
