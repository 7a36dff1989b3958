SELECT i.* FROM item_template i SEMI JOIN variable_loot_ref l ON l.new_entry = i.entry
