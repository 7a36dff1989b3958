WITH last_changes AS (
    SELECT * FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM item_template ANTI JOIN last_changes USING (entry)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_kind)
FROM last_changes
WHERE change_kind <> 'delete'
