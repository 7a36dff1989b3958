WITH originals AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
),
variants AS (
    SELECT i.*, l.entry AS source_entry, l.value AS copy_no
    FROM item_template i JOIN variable_loot_ref l ON l.new_entry = i.entry
),
narrow AS (
    -- With the minimum's factor below `low` it never wins, and above `high` it always does.
    SELECT entry, dmg_min1 / dmg_max1 AS ratio,
        greatest(0.9 / ratio, 0.9) AS low, least(greatest(1.2 / ratio, 0.9), 1.2) AS high
    FROM originals
    WHERE class = 2 AND dmg_min1 > 0 AND dmg_max1 > 0 AND 4 * dmg_min1 > 3 * dmg_max1
)
SELECT n.entry,
    ((high - low) * (ratio * (low + high) / 2 - 0.9) + (1.2 - high) * 0.3) / 0.09
        AS inversion_chance,
    count(v.entry) AS n_variants,
    count(*) FILTER (v.dmg_min1 > v.dmg_max1) AS n_inverted
FROM narrow n LEFT JOIN variants v ON v.source_entry = n.entry
GROUP BY ALL
