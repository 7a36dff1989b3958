WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
variants AS (
    SELECT i.*, l.entry AS source_entry, l.value AS copy_no
    FROM item_template i JOIN variable_loot_ref l ON l.new_entry = i.entry
),
checked AS (
    SELECT v.*, EXISTS (SELECT 1 FROM loot WHERE item = v.source_entry) AS source_in_loot
    FROM variants v
    WHERE NOT EXISTS (SELECT 1 FROM loot WHERE item = v.entry)
      AND NOT EXISTS (SELECT 1 FROM item_instance WHERE item = v.entry)
)
SELECT entry, source_entry, copy_no,
    CASE WHEN source_in_loot THEN 'copy_never_drawn' ELSE 'source_not_in_loot' END AS reason
FROM checked
WHERE NOT (source_in_loot AND copy_no BETWEEN 1 AND 49)
