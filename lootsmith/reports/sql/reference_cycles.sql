WITH RECURSIVE inclusions AS (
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
)
SELECT there.origin AS entry, min(there.list) AS group_entry, count(*) AS group_size,
    min(there.hops) FILTER (there.list = there.origin) AS shortest_cycle
FROM paths there JOIN paths back ON back.origin = there.list AND back.list = there.origin
GROUP BY there.origin
