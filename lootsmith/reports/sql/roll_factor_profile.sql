WITH measured AS (
    SELECT entry, column_name, amount::DOUBLE AS amount
    FROM item_template UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        dmg_min1, dmg_max1, armor, block, stat_value1, stat_value2, stat_value3, stat_value4,
        stat_value5, stat_value6, stat_value7, stat_value8, stat_value9, stat_value10))
),
factors AS (
    SELECT l.new_entry, v.column_name, v.amount / s.amount AS factor
    FROM variable_loot_ref l
    JOIN measured v ON v.entry = l.new_entry
    JOIN measured s ON s.entry = l.entry AND s.column_name = v.column_name
    WHERE v.amount IS NOT NULL AND s.amount <> 0
)
SELECT column_name, count(*) AS n_factors, min(factor) AS min_factor, max(factor) AS max_factor,
    avg(factor) AS mean_factor, stddev_pop(factor) AS sd_factor,
    count(*) FILTER (factor < 1) AS n_weaker,
    count(*) FILTER (factor = 1) AS n_same,
    count(*) FILTER (factor > 1) AS n_stronger
FROM factors
GROUP BY column_name
