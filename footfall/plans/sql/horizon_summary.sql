-- Per 60 s horizon, its quietest and busiest non-empty pane.
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
),
panes AS (SELECT ps, sum(n) AS total FROM door_counts GROUP BY ps),
candidates AS (SELECT ps + k * 10000000 AS he, ps, total FROM panes, range(1, 7) AS r(k)),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY he ORDER BY total ASC, ps) AS r_less,
           row_number() OVER (PARTITION BY he ORDER BY total DESC, ps) AS r_most
    FROM candidates
)
SELECT ((he - 60000000) // 1000)::BIGINT AS window_start_ms, (he // 1000)::BIGINT AS window_end_ms,
       (max(ps) FILTER (WHERE r_less = 1) // 1000)::BIGINT AS less_busy_start_ms,
       max(total) FILTER (WHERE r_less = 1)::BIGINT AS less_busy_count,
       (max(ps) FILTER (WHERE r_most = 1) // 1000)::BIGINT AS busiest_start_ms,
       max(total) FILTER (WHERE r_most = 1)::BIGINT AS busiest_count
FROM ranked GROUP BY he
