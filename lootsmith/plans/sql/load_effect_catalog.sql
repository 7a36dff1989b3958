WITH lines AS (
    SELECT line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM proc_spell_csv
    WHERE line_no > (SELECT min(line_no) FROM proc_spell_csv)
),
parsed AS (
    SELECT line_no, line,
        trim(split_part(line, ',', 1), ' ') AS name_field,
        trim(split_part(line, ',', 2), ' ') AS id_field,
        trim(split_part(line, ',', 3), ' ') AS power_field,
        len(string_split(line, ',')) = 3 AND name_field <> ''
            AND regexp_full_match(id_field, '[0-9]{1,9}')
            AND regexp_full_match(power_field, '[0-9]{1,9}') AS readable,
        CASE WHEN readable THEN name_field END AS name,
        CASE WHEN readable THEN id_field::BIGINT END AS spell_id,
        CASE WHEN readable THEN power_field::INT END AS power
    FROM lines
)
SELECT line_no,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN NOT readable THEN 'malformed'
        WHEN power NOT BETWEEN 1 AND 5 THEN 'bad_power'
        WHEN EXISTS (
            SELECT 1 FROM parsed e
            WHERE e.line_no < p.line_no AND e.spell_id = p.spell_id AND e.power BETWEEN 1 AND 5
        ) THEN 'duplicate'
        ELSE 'ok'
    END AS status,
    name, spell_id, power
FROM parsed p
