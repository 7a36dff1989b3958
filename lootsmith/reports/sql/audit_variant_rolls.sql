WITH amounts AS (
    SELECT entry, class, column_name, amount::DOUBLE AS amount
    FROM item_template UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        dmg_min1, dmg_max1, armor, block, stat_value1, stat_value2, stat_value3, stat_value4,
        stat_value5, stat_value6, stat_value7, stat_value8, stat_value9, stat_value10,
        socketcolor_1, socketcolor_2, socketcolor_3, spellid_1, spellid_2, spellid_3, spellid_4,
        spellid_5))
)
SELECT v.entry, s.entry AS source_entry, v.column_name,
    v.amount AS variant_value, s.amount AS source_value
FROM variable_loot_ref l
JOIN amounts v ON v.entry = l.new_entry
JOIN amounts s ON s.entry = l.entry AND s.column_name = v.column_name
WHERE (CASE
    WHEN v.column_name LIKE 'socketcolor%' THEN v.amount IS NOT DISTINCT FROM s.amount
        OR (v.amount = [8, 4, 2][right(v.column_name, 1)::INT] AND coalesce(s.amount, 0) <= 0)
    WHEN v.column_name LIKE 'spellid%' THEN v.amount IS NOT DISTINCT FROM s.amount
        OR (v.amount > 0 AND s.amount = 0 AND s.class = 2)
    ELSE (v.amount IS NULL AND s.amount IS NULL)
        OR v.amount BETWEEN least(0.9 * s.amount, 1.2 * s.amount) - 0.51
            AND greatest(0.9 * s.amount, 1.2 * s.amount) + 0.51
END) IS NOT TRUE
