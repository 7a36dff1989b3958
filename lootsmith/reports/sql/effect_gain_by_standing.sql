WITH rated AS (
    SELECT *, (dmg_min1 + dmg_max1) / 2 / nullif(delay, 0) * 1000 AS dps FROM item_template
),
variants AS (
    SELECT v.*, l.entry AS source_entry, max(dps) OVER (PARTITION BY subclass) AS best
    FROM rated v JOIN variable_loot_ref l ON l.new_entry = v.entry
),
slots AS (
    SELECT v.entry, v.dps / v.best AS standing,
        unnest([s.spellid_1, s.spellid_2, s.spellid_3, s.spellid_4, s.spellid_5]) AS had,
        unnest([v.spellid_1, v.spellid_2, v.spellid_3, v.spellid_4, v.spellid_5]) AS has
    FROM variants v JOIN item_template s ON s.entry = v.source_entry
    WHERE v.class = 2 AND v.subclass IS NOT NULL AND v.dps >= 0 AND v.best > 0
)
SELECT least(floor(10 * standing + 1e-9), 9)::INT AS band,
    count(DISTINCT entry) AS n_variants,
    count(*) FILTER (had = 0) AS n_open_slots,
    count(*) FILTER (had = 0 AND has > 0) AS n_gained,
    coalesce(sum(greatest(0.025, 0.15 * standing / 0.7 - 0.075)) FILTER (had = 0), 0)
        AS expected_gained
FROM slots
GROUP BY band
