WITH rolled AS (
    SELECT entry, COLUMNS('^(dmg_|armor|block|stat_value|socketcolor|spell)') FROM item_template
),
copied AS (
    SELECT l.new_entry AS entry, class, subclass, name, quality, sellprice, inventorytype,
        itemlevel, requiredlevel, requiredreputationfaction, bonding, delay,
        COLUMNS('^stat_type'), description
    FROM variable_loot_ref l JOIN item_template s ON s.entry = l.entry
),
updated AS (
    (SELECT * FROM item_template LIMIT 0)
    UNION ALL BY NAME
    SELECT * FROM rolled JOIN copied USING (entry)
)
SELECT * FROM updated EXCEPT SELECT * FROM item_template
