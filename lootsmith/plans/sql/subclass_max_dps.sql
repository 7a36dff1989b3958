WITH rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
)
SELECT subclass,
    count(*) FILTER (class = 2) AS n_weapons,
    max(dps) AS max_dps,
    max(dps) FILTER (class = 2) AS weapon_max_dps
FROM rated
WHERE subclass IS NOT NULL
GROUP BY subclass
HAVING n_weapons > 0
