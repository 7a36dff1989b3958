WITH rotating AS (
    SELECT DISTINCT entry AS item FROM variable_loot_ref WHERE value BETWEEN 1 AND 49
)
SELECT floor((epoch_us(dropped_at) - epoch_us(TIMESTAMP '2023-11-09 03:45:00')) / 864e8)::INT
        AS rotation_day,
    item, count(*) AS n_drops,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS total_quantity,
    min(dropped_at) AS first_at, max(dropped_at) AS last_at
FROM (SELECT DISTINCT * FROM loot_drops) SEMI JOIN rotating USING (item)
WHERE dropped_at >= TIMESTAMP '2023-11-09 03:45:00'
GROUP BY ALL
