WITH variants AS (
    SELECT i.*, l.entry AS source_entry, l.value AS copy_no
    FROM item_template i JOIN variable_loot_ref l ON l.new_entry = i.entry
)
SELECT entry, source_entry, min(entry) OVER twins AS kept_entry, count(*) OVER twins AS n_twins
FROM variants
WINDOW twins AS (PARTITION BY source_entry,
    dmg_min1, dmg_max1, armor, block, stat_value1, stat_value2, stat_value3, stat_value4,
    stat_value5, stat_value6, stat_value7, stat_value8, stat_value9, stat_value10,
    socketcolor_1, socketcolor_2, socketcolor_3, spellid_1, spelltrigger_1, spellppmrate_1,
    spellcooldown_1, spellid_2, spelltrigger_2, spellppmrate_2, spellcooldown_2, spellid_3,
    spelltrigger_3, spellppmrate_3, spellcooldown_3, spellid_4, spelltrigger_4, spellppmrate_4,
    spellcooldown_4, spellid_5, spelltrigger_5, spellppmrate_5, spellcooldown_5)
QUALIFY entry > kept_entry
