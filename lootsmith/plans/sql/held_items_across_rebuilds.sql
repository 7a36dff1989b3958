WITH rebuilds (generation, rebuilt_at) AS (
    VALUES (1, TIMESTAMP '2023-11-19 03:45:00'), (2, TIMESTAMP '2023-11-29 03:45:00')
),
versions AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
    UNION ALL BY NAME
    SELECT * FROM item_changes
),
originals AS (
    SELECT * FROM rebuilds JOIN versions ON coalesce(changed_at, rebuilt_at) <= rebuilt_at
    QUALIFY change_kind IS DISTINCT FROM 'delete' AND row_number() OVER (
        PARTITION BY generation, entry ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
copies AS (
    SELECT generation, entry, high_water, unnest(range(50))::INT AS value
    FROM (SELECT *, max(entry) OVER (PARTITION BY generation) AS high_water FROM originals)
    WHERE (class = 4 OR (class = 2 AND dmg_min1 > 5))
      AND (itemlevel > 199 OR (bonding = 1 AND requiredlevel = 70
           AND (quality = 4 OR (quality = 3 AND itemlevel = 115))))
      AND NOT regexp_matches(lower(name), 'gladiator|high warlord|grand marshal|^chancellor''s')
      AND requiredreputationfaction = 0
),
lineages AS (
    SELECT 0 AS generation, new_entry, entry, value FROM variable_loot_ref
    UNION ALL
    SELECT generation,
        high_water + 1 + row_number() OVER (PARTITION BY generation ORDER BY value, entry),
        entry, value
    FROM copies
)
SELECT guid, player_id, item, acquired_at, l.generation, l.entry AS source_entry,
    l.value AS copy_no, today.new_entry AS current_key,
    CASE WHEN current_key IS NULL THEN 'retired' WHEN current_key = item THEN 'intact'
         ELSE 'moved' END AS fate
FROM item_instance
JOIN lineages l ON l.new_entry = item
LEFT JOIN lineages today ON today.generation = 2 AND today.entry = l.entry AND today.value = l.value
WHERE acquired_at IS NOT NULL
  AND l.generation = (SELECT count(*) FROM rebuilds WHERE rebuilt_at <= acquired_at)
