WITH versions AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL BY NAME
    SELECT 'reference' AS loot_table, * FROM reference_loot_template
    UNION ALL BY NAME
    SELECT DISTINCT * FROM loot_edits WHERE loot_table IN ('creature', 'reference')
)
SELECT * EXCLUDE (edit_id, edited_at, edit_kind)
FROM versions
QUALIFY edit_kind IS DISTINCT FROM 'delete' AND rank() OVER (
    PARTITION BY loot_table, entry, item, reference
    ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
