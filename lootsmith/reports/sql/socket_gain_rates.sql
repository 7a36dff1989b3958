WITH pairs AS (
    SELECT v, s
    FROM variable_loot_ref l
    JOIN item_template v ON v.entry = l.new_entry
    JOIN item_template s ON s.entry = l.entry
),
sockets AS (
    SELECT s.class, unnest([1, 2, 3]) AS socket, unnest([8, 4, 2]) AS colour,
        unnest([s.socketcolor_1, s.socketcolor_2, s.socketcolor_3]) AS had,
        unnest([v.socketcolor_1, v.socketcolor_2, v.socketcolor_3]) AS has
    FROM pairs
)
SELECT class, socket, count(*) AS n_empty, count(*) FILTER (has = colour) AS n_gained,
    n_gained / n_empty AS gain_rate, (5 * n_gained - n_empty) / (2 * sqrt(n_empty)) AS z_score
FROM sockets
WHERE had IS NULL OR had <= 0
GROUP BY class, socket
