-- Category sets found in at least five baskets and one in 500, grown one category at a time.
WITH RECURSIVE held AS (
    SELECT DISTINCT session_no, v.category_id
    FROM valid_rows v JOIN (SELECT DISTINCT user_id, timestamp, session_no FROM bot_free)
        USING (user_id, timestamp)
    WHERE v.category_id IS NOT NULL
),
support AS (SELECT greatest(5, count(DISTINCT session_no) / 500) AS needed FROM held),
grown (members, session_no) AS (
    SELECT [category_id], session_no FROM held
    UNION ALL
    SELECT list_append(members, category_id), session_no
    FROM grown JOIN held USING (session_no) WHERE category_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category_id) >= (SELECT needed FROM support)
)
SELECT array_to_string(members, ',') AS categories, len(members)::INT AS set_size,
       count(*) AS sessions
FROM grown WHERE len(members) > 1 GROUP BY members
