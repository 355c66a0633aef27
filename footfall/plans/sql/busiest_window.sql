-- Per 60 s horizon ending on a pane boundary, the winning 10 s pane of busiest_window; ties go to the earliest pane.
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
),
panes AS (SELECT ps, sum(n) AS total FROM door_counts GROUP BY ps),
candidates AS (SELECT ps + k * 10000000 AS he, ps, total FROM panes, range(1, 7) AS r(k))
SELECT ((he - 60000000) // 1000)::BIGINT AS window_start_ms, (he // 1000)::BIGINT AS window_end_ms,
       (ps // 1000)::BIGINT AS period_start_ms, ((ps + 10000000) // 1000)::BIGINT AS period_end_ms,
       total::BIGINT AS period_count
FROM (SELECT *, row_number() OVER (PARTITION BY he ORDER BY total DESC, ps ASC) AS rn FROM candidates)
WHERE rn = 1
