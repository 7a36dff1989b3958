SELECT DISTINCT d.*,
    floor((epoch_us(dropped_at) - epoch_us(TIMESTAMP '2023-11-09 03:45:00')) / 864e8)::INT
        AS rotation_day,
    CASE
        WHEN dropped_at IS NULL THEN 'no_time'
        WHEN i.entry IS NULL THEN 'unknown_item'
        WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
        ELSE 'ok'
    END AS status
FROM loot_drops d LEFT JOIN item_template i ON i.entry = d.item
