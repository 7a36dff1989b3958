WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
drawable AS (
    SELECT entry AS item, new_entry FROM variable_loot_ref WHERE value BETWEEN 1 AND 49
),
row_counts AS (
    SELECT loot_table, entry, count(*) AS n_rows,
        count(*) FILTER (item IN (SELECT item FROM drawable)) AS n_rotating
    FROM loot
    GROUP BY ALL
),
variant_counts AS (
    SELECT loot_table, entry, count(DISTINCT new_entry) AS n_variants
    FROM loot LEFT JOIN drawable USING (item)
    GROUP BY ALL
)
SELECT loot_table, entry, n_rows, n_rotating, n_rotating / n_rows AS rotating_share, n_variants
FROM row_counts JOIN variant_counts USING (loot_table, entry)
