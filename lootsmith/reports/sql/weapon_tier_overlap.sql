WITH rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
),
weapons AS (
    SELECT entry, subclass, itemlevel, dps,
        entry IN (SELECT new_entry FROM variable_loot_ref) AS is_variant
    FROM rated
    WHERE class = 2 AND subclass IS NOT NULL AND itemlevel IS NOT NULL AND dps IS NOT NULL
)
SELECT v.entry, v.subclass, v.itemlevel, v.dps, count(o.entry) AS n_higher,
    count(*) FILTER (v.dps - o.dps > 1e-9) AS n_beaten
FROM weapons v
LEFT JOIN (SELECT * FROM weapons WHERE NOT is_variant) o
    ON o.subclass = v.subclass AND o.itemlevel > v.itemlevel
WHERE v.is_variant
GROUP BY ALL
