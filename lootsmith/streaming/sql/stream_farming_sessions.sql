WITH rotating AS (
    SELECT DISTINCT entry AS item FROM variable_loot_ref WHERE value BETWEEN 1 AND 49
),
drops AS (
    SELECT *,
        dropped_at > lag(dropped_at) OVER (PARTITION BY player_id ORDER BY dropped_at)
            + INTERVAL 30 MINUTE AS after_a_break
    FROM (SELECT DISTINCT * FROM loot_drops) SEMI JOIN rotating USING (item)
    WHERE player_id IS NOT NULL AND dropped_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_a_break) OVER (PARTITION BY player_id ORDER BY dropped_at) AS breaks
    FROM drops
)
SELECT player_id, min(dropped_at) AS started_at, max(dropped_at) AS ended_at,
    count(*) AS n_drops, avg(i.itemlevel) AS mean_itemlevel
FROM numbered d LEFT JOIN item_template i ON i.entry = d.item
GROUP BY player_id, breaks
