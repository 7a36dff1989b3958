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
),
measures AS (
    SELECT unnest(range(14)) AS place, unnest([
        'dmg_min1', 'dmg_max1', 'armor', 'block', 'stat_value1', 'stat_value2', 'stat_value3',
        'stat_value4', 'stat_value5', 'stat_value6', 'stat_value7', 'stat_value8',
        'stat_value9', 'stat_value10']) AS name
),
observed AS (
    SELECT x.column_name AS column_a, y.column_name AS column_b, count(*) AS n_pairs,
        CASE WHEN count(DISTINCT x.factor) > 1 AND count(DISTINCT y.factor) > 1
            THEN corr(x.factor, y.factor) END AS correlation
    FROM factors x JOIN factors y USING (new_entry)
    GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(o.n_pairs, 0) AS n_pairs, o.correlation
FROM measures a
JOIN measures b ON a.place < b.place
LEFT JOIN observed o ON o.column_a = a.name AND o.column_b = b.name
