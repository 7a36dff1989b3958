SELECT * EXCLUDE (class), class
FROM item_template WHERE entry NOT IN (SELECT new_entry FROM variable_loot_ref)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_kind) FROM item_changes
WHERE entry NOT IN (SELECT entry FROM item_template UNION SELECT new_entry FROM variable_loot_ref)
QUALIFY change_kind <> 'delete'
    AND row_number() OVER (PARTITION BY entry ORDER BY changed_at DESC, change_id DESC) = 1
