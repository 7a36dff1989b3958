WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
checked AS (
    SELECT *,
        item IS NULL AND reference IS NULL AS no_target,
        item IS NOT NULL AND item NOT IN (SELECT entry FROM item_template) AS unknown_item,
        item IN (SELECT new_entry FROM variable_loot_ref) AS already_variant,
        reference IS NOT NULL AND reference NOT IN (SELECT entry FROM reference_loot_template)
            AS unknown_reference,
        n_rows > 1 AS repeated_key
    FROM (SELECT loot_table, entry, item, reference, count(*) AS n_rows FROM loot GROUP BY ALL)
)
SELECT loot_table, entry, item, reference, problem, n_rows
FROM checked UNPIVOT (holds FOR problem IN (
    no_target, unknown_item, already_variant, unknown_reference, repeated_key))
WHERE holds
