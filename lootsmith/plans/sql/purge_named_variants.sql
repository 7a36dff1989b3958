SELECT * EXCLUDE (class), class
FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
