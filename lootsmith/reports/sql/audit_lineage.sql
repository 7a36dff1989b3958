WITH loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
sources AS (
    SELECT l.entry,
        l.entry IN (SELECT entry FROM item_template) AS source_exists,
        count(*) AS n_copies,
        count(*) FILTER (v.entry IS NULL) AS n_missing,
        count(*) FILTER (v.entry IS NULL AND l.value BETWEEN 1 AND 49) AS n_missing_drawable,
        list(l.value ORDER BY l.value) = range(50) AS full_set
    FROM variable_loot_ref l LEFT JOIN item_template v ON v.entry = l.new_entry
    GROUP BY l.entry
)
SELECT * EXCLUDE (full_set),
    (SELECT count(*) FROM loot WHERE item = s.entry) AS n_loot_rows,
    CASE
        WHEN n_missing = n_copies THEN 'no_variants'
        WHEN n_missing > 0 OR NOT full_set THEN 'incomplete'
        WHEN NOT source_exists THEN 'no_source'
        ELSE 'ok'
    END AS status
FROM sources s
