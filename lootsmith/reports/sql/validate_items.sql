WITH slots AS (
    SELECT *, unnest([spellid_1, spellid_2, spellid_3, spellid_4, spellid_5]) AS effect,
        unnest([spellppmrate_1, spellppmrate_2, spellppmrate_3, spellppmrate_4, spellppmrate_5])
            AS rate
    FROM item_template
    WHERE class IN (2, 4) OR class IS NULL
),
checked AS (
    SELECT entry,
        class IS NULL OR name IS NULL OR quality IS NULL OR itemlevel IS NULL OR bonding IS NULL
            OR requiredlevel IS NULL OR requiredreputationfaction IS NULL AS null_rule_input,
        trim(name, ' ') = '' AS blank_name,
        class = 2 AND subclass IS NULL AS no_subclass,
        class = 2 AND (delay = 0 OR delay IS NULL OR dmg_min1 IS NULL OR dmg_max1 IS NULL)
            AS no_dps,
        class = 2 AND dmg_min1 > dmg_max1 AS inverted_damage,
        class = 2 AND (effect IS NULL OR effect < 0) AS blocked_slot,
        class = 2 AND rate = 99 AS placeholder_rate,
        class = 2 AND rate = 99 AND NOT EXISTS (SELECT 1 FROM proc_spell WHERE spell_id = effect)
            AS unresolvable_rate
    FROM slots
)
SELECT DISTINCT entry, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (entry)) INTO NAME problem VALUE holds)
WHERE holds
