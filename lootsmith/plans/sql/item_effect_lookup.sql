WITH slots AS (
    SELECT entry, unnest([1, 2, 3, 4, 5]) AS slot,
        unnest([spellid_1, spellid_2, spellid_3, spellid_4, spellid_5])
            AS spell_id,
        unnest([spelltrigger_1, spelltrigger_2, spelltrigger_3, spelltrigger_4, spelltrigger_5])
            AS spell_trigger,
        unnest([spellppmrate_1, spellppmrate_2, spellppmrate_3, spellppmrate_4, spellppmrate_5])
            AS rate,
        unnest([spellcooldown_1, spellcooldown_2, spellcooldown_3, spellcooldown_4,
            spellcooldown_5])
            AS cooldown
    FROM item_template
)
SELECT s.*, c.name AS effect_name, c.power
FROM slots s LEFT JOIN proc_spell c ON c.spell_id = s.spell_id
WHERE s.spell_id <> 0
