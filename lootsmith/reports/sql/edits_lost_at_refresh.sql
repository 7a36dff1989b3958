WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
last_edits AS (
    SELECT * FROM loot_edits
    QUALIFY row_number() OVER (
        PARTITION BY loot_table, entry, item, reference ORDER BY edited_at DESC, edit_id DESC) = 1
),
compared AS (
    SELECT e.loot_table, e.entry, e.item, e.reference, e.edit_id, e.edited_at, e.edit_kind,
        count(l.entry) AS n_backup_rows,
        bool_or(e.chance IS DISTINCT FROM l.chance
            OR e.questrequired IS DISTINCT FROM l.questrequired
            OR e.groupid IS DISTINCT FROM l.groupid
            OR e.mincount IS DISTINCT FROM l.mincount
            OR e.maxcount IS DISTINCT FROM l.maxcount
            OR e.remark IS DISTINCT FROM l.remark) AS differs
    FROM last_edits e
    LEFT JOIN loot l ON e.loot_table = l.loot_table AND e.entry = l.entry
        AND e.item IS NOT DISTINCT FROM l.item AND e.reference IS NOT DISTINCT FROM l.reference
    GROUP BY ALL
)
SELECT loot_table, entry, item, reference, edit_id, edited_at,
    CASE
        WHEN edit_kind = 'delete' THEN 'removed'
        WHEN n_backup_rows = 0 THEN 'added'
        ELSE 'changed'
    END AS difference,
    n_backup_rows
FROM compared
WHERE CASE WHEN edit_kind = 'delete' THEN n_backup_rows > 0 ELSE n_backup_rows <> 1 OR differs END
