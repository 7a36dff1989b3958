WITH originals AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
),
eligible AS (
    SELECT * FROM originals
    WHERE (class = 4 OR (class = 2 AND dmg_min1 > 5))
      AND (itemlevel > 199 OR (bonding = 1 AND requiredlevel = 70
           AND (quality = 4 OR (quality = 3 AND itemlevel = 115))))
      AND NOT regexp_matches(lower(name), 'gladiator|high warlord|grand marshal|^chancellor''s')
      AND requiredreputationfaction = 0
),
added AS (
    SELECT entry, unnest(range(50))::INT AS value
    FROM eligible ANTI JOIN variable_loot_ref USING (entry)
),
used_keys AS (
    SELECT entry FROM item_template UNION ALL SELECT new_entry FROM variable_loot_ref
)
SELECT new_entry, entry, value,
    CASE WHEN entry IN (SELECT entry FROM eligible) THEN 'keep' ELSE 'retire' END AS sync_action
FROM variable_loot_ref
UNION ALL
SELECT (SELECT max(entry) FROM used_keys) + 1 + row_number() OVER (ORDER BY value, entry),
    entry, value, 'add'
FROM added
