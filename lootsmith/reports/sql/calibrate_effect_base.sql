WITH RECURSIVE rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
),
slots AS (
    SELECT *, unnest([spellid_1, spellid_2, spellid_3, spellid_4, spellid_5]) AS effect
    FROM (SELECT *, max(dps) OVER (PARTITION BY subclass) AS best FROM rated)
),
open_slots AS (
    SELECT subclass, 0.15 * (dps / best) / 0.7 AS bonus
    FROM slots
    WHERE effect = 0 AND class = 2 AND subclass IS NOT NULL AND dps >= 0 AND best > 0
),
halving(subclass, base, step) AS (
    SELECT DISTINCT subclass, 1::DOUBLE, 0.25::DOUBLE FROM open_slots
    UNION ALL
    SELECT subclass, base + sign(avg(greatest(0.025, 1 - base + bonus)) - 0.1) * step, step / 2
    FROM halving JOIN open_slots USING (subclass)
    WHERE step > 1e-15
    GROUP BY subclass, base, step
)
SELECT subclass, count(*) AS n_open_slots,
    avg(greatest(0.025, 1 - 1.075 + bonus)) AS current_chance,
    (SELECT arg_min(base, step) FROM halving h WHERE h.subclass = o.subclass) AS tuned_base
FROM open_slots o
GROUP BY subclass
