WITH patches AS (
    SELECT entry, COLUMNS('^spell') FROM item_changes
    WHERE change_kind <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY changed_at DESC, change_id DESC) = 1
),
patched AS (
    SELECT *
    FROM (SELECT * NOT LIKE 'spell%' FROM item_template WHERE class = 2)
    JOIN patches USING (entry)
)
SELECT * EXCLUDE (class), class FROM item_template ANTI JOIN patched USING (entry)
UNION ALL BY NAME
SELECT * FROM patched
