-- Pane totals of the panes a zero-delay watermark has closed.
SELECT * FROM (
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
)
SELECT (ps // 1000)::BIGINT AS period_start_ms, ((ps + 10000000) // 1000)::BIGINT AS period_end_ms,
       sum(n)::BIGINT AS count
FROM door_counts GROUP BY ps
) WHERE period_end_ms * 1000 <= (SELECT max(epoch_us(event_time)) FROM door_events)
