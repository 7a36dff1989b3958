WITH pairs AS (
    SELECT v, s
    FROM variable_loot_ref l
    JOIN item_template v ON v.entry = l.new_entry
    JOIN item_template s ON s.entry = l.entry
),
slots AS (
    SELECT v.entry,
        unnest([s.spellid_1, s.spellid_2, s.spellid_3, s.spellid_4, s.spellid_5]) AS had,
        unnest([v.spellid_1, v.spellid_2, v.spellid_3, v.spellid_4, v.spellid_5]) AS has,
        unnest([v.spellppmrate_1, v.spellppmrate_2, v.spellppmrate_3, v.spellppmrate_4,
            v.spellppmrate_5]) AS rate
    FROM pairs
)
SELECT c.spell_id, c.power, count(p.entry) AS n_picks, count(DISTINCT p.entry) AS n_variants,
    count(p.entry) / nullif(avg(count(p.entry)) OVER (), 0) AS relative_frequency,
    avg(p.rate) AS mean_rate
FROM proc_spell c LEFT JOIN (SELECT * FROM slots WHERE had = 0) p ON p.has = c.spell_id
GROUP BY c.spell_id, c.power
