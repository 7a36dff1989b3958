WITH RECURSIVE rotating AS (
    SELECT DISTINCT entry AS item FROM variable_loot_ref WHERE value BETWEEN 1 AND 49
),
loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
chances AS (
    SELECT *, least(greatest(coalesce(chance, 0) / 100, 0), 1) AS p FROM loot
),
direct AS (
    SELECT loot_table, entry,
        coalesce(sum(p) FILTER (item IN (SELECT item FROM rotating)), 0) AS direct_yield
    FROM chances
    GROUP BY ALL
),
visits(creature, loot_table, entry, weight, depth) AS (
    SELECT entry, loot_table, entry, 1::DOUBLE, 0 FROM direct WHERE loot_table = 'creature'
    UNION ALL
    SELECT v.creature, 'reference', c.reference, sum(v.weight * c.p), v.depth + 1
    FROM visits v JOIN chances c USING (loot_table, entry)
    WHERE c.reference IS NOT NULL AND v.depth < 10
    GROUP BY v.creature, c.reference, v.depth
)
SELECT creature AS entry, sum(direct_yield) FILTER (depth = 0) AS direct_yield,
    sum(weight * direct_yield) AS total_yield
FROM visits JOIN direct USING (loot_table, entry)
GROUP BY creature
