WITH variants AS (
    SELECT i.*, l.entry AS source_entry, l.value AS copy_no
    FROM item_template i JOIN variable_loot_ref l ON l.new_entry = i.entry
),
totals AS (
    SELECT source_entry, entry, copy_no,
        coalesce(dmg_min1, 0) + coalesce(dmg_max1, 0) AS damage_total,
        list_sum([0, stat_value1, stat_value2, stat_value3, stat_value4, stat_value5,
            stat_value6, stat_value7, stat_value8, stat_value9, stat_value10])::BIGINT
            AS stat_total,
        coalesce(armor, 0)::BIGINT + coalesce(block, 0) AS defence_total
    FROM variants
    WHERE copy_no BETWEEN 1 AND 49
)
SELECT source_entry,
    row_number() OVER (PARTITION BY source_entry
        ORDER BY damage_total DESC, stat_total DESC, defence_total DESC, entry)::INT AS place,
    * EXCLUDE (source_entry)
FROM totals
QUALIFY place <= 3
