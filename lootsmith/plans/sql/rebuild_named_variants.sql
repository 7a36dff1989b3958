WITH versions AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
    UNION ALL BY NAME
    SELECT * FROM item_changes WHERE changed_at <= TIMESTAMP '2023-11-19 03:45:00'
),
originals AS (
    SELECT * FROM versions
    QUALIFY change_kind IS DISTINCT FROM 'delete' AND row_number() OVER (
        PARTITION BY entry ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
copies AS (
    SELECT class, name, 1 AS generation, entry, unnest(range(50))::INT AS value
    FROM originals
    WHERE (class = 4 OR (class = 2 AND dmg_min1 > 5))
      AND (itemlevel > 199 OR (bonding = 1 AND requiredlevel = 70
           AND (quality = 4 OR (quality = 3 AND itemlevel = 115))))
      AND NOT regexp_matches(lower(name), 'gladiator|high warlord|grand marshal|^chancellor''s')
      AND requiredreputationfaction = 0
),
variants AS (
    SELECT (SELECT max(entry) FROM originals) + 1 + row_number() OVER (ORDER BY value, entry)
        AS new_entry, *
    FROM copies
)
SELECT v.*, same_copy.new_entry AS previous_key,
    coalesce(same_key.entry <> v.entry OR same_key.value <> v.value, false) AS key_reused
FROM variants v
LEFT JOIN variable_loot_ref same_copy ON same_copy.entry = v.entry AND same_copy.value = v.value
LEFT JOIN variable_loot_ref same_key ON same_key.new_entry = v.new_entry
