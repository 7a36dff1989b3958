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
loot AS (
    SELECT 'creature' AS loot_table, * FROM creature_loot_template
    UNION ALL
    SELECT 'reference', * FROM reference_loot_template
),
figures AS (
    SELECT (SELECT count(*) FROM originals) AS n_originals,
        (SELECT count(*) FROM eligible) AS n_eligible,
        (SELECT max(entry) + 2 FROM originals WHERE EXISTS (SELECT 1 FROM eligible)) AS first_key
)
SELECT n_originals, n_eligible,
    (SELECT count(*) FROM item_template) - n_originals AS n_purged,
    50 * n_eligible AS n_variants,
    n_originals + 50 * n_eligible AS n_items_after,
    first_key,
    first_key + 50 * n_eligible - 1 AS last_key,
    (SELECT count(*) FROM variable_loot_ref
        WHERE new_entry BETWEEN first_key AND first_key + 50 * n_eligible - 1) AS n_keys_reused,
    (SELECT count(*) FROM loot WHERE item IN (SELECT entry FROM eligible)) AS n_loot_rows
FROM figures
