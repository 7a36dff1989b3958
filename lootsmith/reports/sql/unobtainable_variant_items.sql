WITH RECURSIVE live(list) AS (
    SELECT reference FROM creature_loot_template
    UNION
    SELECT s.reference FROM live JOIN reference_loot_template s ON s.entry = live.list
),
obtainable AS (
    SELECT item FROM creature_loot_template
    UNION
    SELECT s.item FROM live JOIN reference_loot_template s ON s.entry = live.list
)
SELECT l.entry, count(DISTINCT l.new_entry) AS n_variants, count(DISTINCT s.entry) AS n_dead_lists,
    CASE WHEN n_dead_lists = 0 THEN 'unlisted' ELSE 'unreached' END AS reason
FROM variable_loot_ref l
ANTI JOIN obtainable o ON o.item = l.entry
LEFT JOIN reference_loot_template s ON s.item = l.entry
GROUP BY l.entry
