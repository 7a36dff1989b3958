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
)
SELECT * FROM eligible
