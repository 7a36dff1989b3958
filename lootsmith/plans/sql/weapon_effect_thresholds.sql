WITH rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
),
scored AS (
    SELECT *, max(dps) OVER (PARTITION BY subclass) AS max_dps,
        round(1.075 - dps / nullif(max_dps * 0.7, 0) * 0.15, 4) AS raw
    FROM rated
)
SELECT entry, subclass, dps, max_dps,
    (CASE WHEN raw > 0.975 THEN 0.975 WHEN raw < -0.9999 THEN -0.9999 ELSE raw END)::DECIMAL(4, 4)
        AS threshold
FROM scored
WHERE class = 2 AND subclass IS NOT NULL
