-- The six statistics of the door events archive, labelled.
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY ps ORDER BY n DESC, door_id) AS r_most,
           row_number() OVER (PARTITION BY ps ORDER BY n ASC, door_id) AS r_less,
           row_number() OVER (PARTITION BY ps ORDER BY n_in DESC NULLS LAST, door_id) AS r_ins,
           row_number() OVER (PARTITION BY ps ORDER BY n_out DESC NULLS LAST, door_id) AS r_outs
    FROM door_counts
),
door_stats AS (
    SELECT 'door_most_used' AS stat, * FROM ranked WHERE r_most = 1
    UNION ALL SELECT 'door_less_used', * FROM ranked WHERE r_less = 1
    UNION ALL SELECT 'door_max_ins', * FROM ranked WHERE r_ins = 1
    UNION ALL SELECT 'door_max_outs', * FROM ranked WHERE r_outs = 1
),
panes AS (SELECT ps, sum(n) AS total FROM door_counts GROUP BY ps),
candidates AS (SELECT ps + k * 10000000 AS he, ps, total FROM panes, range(1, 7) AS r(k)),
period_ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY he ORDER BY total ASC, ps) AS r_less,
           row_number() OVER (PARTITION BY he ORDER BY total DESC, ps) AS r_most
    FROM candidates
),
period_stats AS (
    SELECT 'less_busy_window' AS stat, * FROM period_ranked WHERE r_less = 1
    UNION ALL SELECT 'busiest_window', * FROM period_ranked WHERE r_most = 1
)
SELECT stat, (ps // 1000)::BIGINT AS window_start_ms, ((ps + 10000000) // 1000)::BIGINT AS window_end_ms,
       door_id::INTEGER AS door_id, n::BIGINT AS count, n_in::BIGINT AS in_count, n_out::BIGINT AS out_count,
       NULL::BIGINT AS period_start_ms, NULL::BIGINT AS period_end_ms, NULL::BIGINT AS period_count
FROM door_stats
UNION ALL
SELECT stat, ((he - 60000000) // 1000)::BIGINT, (he // 1000)::BIGINT,
       NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT,
       (ps // 1000)::BIGINT, ((ps + 10000000) // 1000)::BIGINT, total::BIGINT
FROM period_stats
