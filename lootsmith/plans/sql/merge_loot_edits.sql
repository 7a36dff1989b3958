WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
last_edits AS (
    SELECT * FROM loot_edits
    QUALIFY row_number() OVER (
        PARTITION BY loot_table, entry, item, reference ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT l.*, NULL::BIGINT AS edit_id
FROM loot l
ANTI JOIN last_edits e ON e.loot_table = l.loot_table AND e.entry = l.entry
    AND e.item IS NOT DISTINCT FROM l.item AND e.reference IS NOT DISTINCT FROM l.reference
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, edit_kind) FROM last_edits WHERE edit_kind <> 'delete'
