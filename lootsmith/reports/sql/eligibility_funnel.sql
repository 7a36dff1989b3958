WITH originals AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
)
SELECT class, quality,
    CASE
        WHEN (class = 4 OR (class = 2 AND dmg_min1 > 5)) IS NOT TRUE THEN 'kind'
        WHEN (itemlevel > 199 OR (bonding = 1 AND requiredlevel = 70
            AND (quality = 4 OR (quality = 3 AND itemlevel = 115)))) IS NOT TRUE THEN 'level'
        WHEN regexp_matches(lower(name), 'gladiator|high warlord|grand marshal|^chancellor''s')
            IS NOT FALSE THEN 'name'
        WHEN (requiredreputationfaction = 0) IS NOT TRUE THEN 'reputation'
        ELSE 'eligible'
    END AS outcome,
    count(*) AS n_items
FROM originals
GROUP BY ALL
