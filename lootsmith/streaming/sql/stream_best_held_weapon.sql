WITH rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
)
SELECT h.player_id, l.entry AS source_entry,
    count(*) OVER (PARTITION BY h.player_id, l.entry) AS n_held,
    h.guid, h.item, w.dps, h.acquired_at
FROM item_instance h
JOIN variable_loot_ref l ON l.new_entry = h.item
JOIN rated w ON w.entry = h.item
WHERE h.player_id IS NOT NULL AND w.class = 2 AND w.dps IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h.player_id, l.entry ORDER BY w.dps DESC, h.acquired_at NULLS LAST, h.guid) = 1
