WITH originals AS (
    SELECT * FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
),
measured AS (
    SELECT entry, column_name, amount::DOUBLE AS amount
    FROM item_template UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        dmg_min1, dmg_max1, armor, block, stat_value1, stat_value2, stat_value3, stat_value4,
        stat_value5, stat_value6, stat_value7, stat_value8, stat_value9, stat_value10))
),
alike AS (
    SELECT v.entry, s.entry AS source_entry
    FROM originals v
    JOIN originals s ON s.entry < v.entry AND s.name = v.name AND s.class = v.class
        AND s.subclass IS NOT DISTINCT FROM v.subclass AND s.quality IS NOT DISTINCT FROM v.quality
        AND s.itemlevel IS NOT DISTINCT FROM v.itemlevel AND s.delay IS NOT DISTINCT FROM v.delay
    WHERE v.class IN (2, 4)
),
fits AS (
    SELECT a.entry, a.source_entry
    FROM alike a
    JOIN measured v ON v.entry = a.entry
    JOIN measured s ON s.entry = a.source_entry AND s.column_name = v.column_name
    WHERE (v.amount IS NULL AND s.amount IS NULL)
        OR v.amount BETWEEN least(0.9 * s.amount, 1.2 * s.amount) - 0.51
            AND greatest(0.9 * s.amount, 1.2 * s.amount) + 0.51
    GROUP BY ALL
    HAVING count(*) = 14
)
SELECT entry, min(source_entry) AS source_entry, count(*) AS n_sources FROM fits GROUP BY entry
