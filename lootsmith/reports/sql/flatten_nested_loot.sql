WITH RECURSIVE rotating AS (
    SELECT DISTINCT entry AS item FROM variable_loot_ref WHERE value BETWEEN 1 AND 49
),
inclusions AS (
    SELECT DISTINCT entry, reference FROM reference_loot_template WHERE reference IS NOT NULL
),
reach(origin, list) AS (
    SELECT entry, reference FROM inclusions
    UNION
    SELECT r.origin, i.reference FROM reach r JOIN inclusions i ON i.entry = r.list
),
walks(origin, list, hops, most) AS (
    -- No shortest path is longer than the number of lists that its origin reaches.
    SELECT entry, reference, 1, (SELECT count(*) FROM reach WHERE origin = entry) FROM inclusions
    UNION
    SELECT w.origin, i.reference, w.hops + 1, w.most
    FROM walks w JOIN inclusions i ON i.entry = w.list
    WHERE w.hops < w.most
),
paths AS (
    SELECT origin, list, min(hops) AS hops FROM walks GROUP BY ALL
),
reached AS (
    SELECT entry, reference AS list, 1 AS depth FROM creature_loot_template
    UNION
    SELECT c.entry, p.list, p.hops + 1
    FROM creature_loot_template c JOIN paths p ON p.origin = c.reference
),
mentions AS (
    SELECT entry, item, 'own' AS list, 0 AS depth FROM creature_loot_template
    UNION ALL
    SELECT r.entry, s.item, r.list::VARCHAR, r.depth
    FROM reached r JOIN reference_loot_template s ON s.entry = r.list
)
SELECT entry, item, min(depth) AS min_depth, count(DISTINCT list) AS n_lists
FROM mentions SEMI JOIN rotating USING (item)
GROUP BY ALL
