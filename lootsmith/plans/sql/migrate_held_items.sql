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
rebuilt AS (
    SELECT entry, value,
        (SELECT max(entry) FROM originals) + 1 + row_number() OVER (ORDER BY value, entry) AS item
    FROM (SELECT entry, unnest(range(50)) AS value FROM eligible)
)
SELECT h.guid, h.player_id, h.item AS old_item, l.entry AS source_entry, l.value AS copy_no,
    coalesce(r.item, o.entry) AS new_item,
    CASE
        WHEN r.item IS NOT NULL THEN 'moved'
        WHEN o.entry IS NOT NULL THEN 'reverted'
        ELSE 'lost'
    END AS outcome
FROM item_instance h
JOIN variable_loot_ref l ON l.new_entry = h.item
LEFT JOIN rebuilt r ON r.entry = l.entry AND r.value = l.value
LEFT JOIN originals o ON o.entry = l.entry
