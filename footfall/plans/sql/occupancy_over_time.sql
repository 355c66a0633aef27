-- Entries, exits and people inside per 10 s pane.
WITH panes AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1
)
SELECT (ps // 1000)::BIGINT AS window_start_ms, (ps // 1000 + 10000)::BIGINT AS window_end_ms,
       n_in::BIGINT AS in_count, n_out::BIGINT AS out_count,
       (sum(n_in - n_out) OVER (ORDER BY ps))::BIGINT AS occupancy
FROM panes
