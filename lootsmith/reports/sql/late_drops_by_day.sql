WITH drops AS (
    SELECT DISTINCT drop_id, dropped_at, logged_at,
        floor((epoch_us(dropped_at) - epoch_us(TIMESTAMP '2023-11-09 03:45:00')) / 864e8)::INT
            AS rotation_day,
        floor((epoch_us(logged_at) - epoch_us(TIMESTAMP '2023-11-09 03:45:00')) / 864e8)::INT
            AS log_day
    FROM loot_drops
    WHERE dropped_at IS NOT NULL
)
SELECT rotation_day, count(*) AS n_drops,
    count(*) FILTER (log_day > rotation_day) AS n_late,
    count(*) FILTER (logged_at < dropped_at) AS n_early,
    coalesce(max(log_day - rotation_day) FILTER (log_day > rotation_day), 0) AS max_days_late
FROM drops
GROUP BY rotation_day
