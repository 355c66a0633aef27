-- Per 10 s pane, the winning door of door_less_used; ties go to the lowest door id.
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
)
SELECT (ps // 1000)::BIGINT AS window_start_ms, ((ps + 10000000) // 1000)::BIGINT AS window_end_ms,
       door_id, n::BIGINT AS count, n_in::BIGINT AS in_count, n_out::BIGINT AS out_count
FROM (SELECT *, row_number() OVER (PARTITION BY ps ORDER BY n ASC, door_id ASC) AS rn FROM door_counts)
WHERE rn = 1
