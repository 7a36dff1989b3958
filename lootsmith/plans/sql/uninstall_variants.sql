WITH originals AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
),
mentions AS (
    SELECT 'creature_loot_template' AS table_name, item FROM creature_loot_template
    UNION ALL
    SELECT 'reference_loot_template', item FROM reference_loot_template
    UNION ALL
    SELECT 'item_instance', item FROM item_instance
)
SELECT table_name, coalesce(l.entry, m.item) AS item, count(*) AS n_rows,
    count(l.entry) AS n_reverted, count(o.entry) > 0 AS item_exists
FROM mentions m
LEFT JOIN variable_loot_ref l ON l.new_entry = m.item
LEFT JOIN originals o ON o.entry = coalesce(l.entry, m.item)
GROUP BY 1, 2
