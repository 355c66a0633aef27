-- Per pane, the total and the four winning door ids.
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
           row_number() OVER (PARTITION BY ps ORDER BY n_in DESC, door_id) AS r_ins,
           row_number() OVER (PARTITION BY ps ORDER BY n_out DESC, door_id) AS r_outs
    FROM door_counts
)
SELECT (ps // 1000)::BIGINT AS window_start_ms, ((ps + 10000000) // 1000)::BIGINT AS window_end_ms,
       sum(n)::BIGINT AS total,
       max(door_id) FILTER (WHERE r_most = 1)::INTEGER AS most_used_door,
       max(door_id) FILTER (WHERE r_less = 1)::INTEGER AS less_used_door,
       max(door_id) FILTER (WHERE r_ins = 1)::INTEGER AS max_ins_door,
       max(door_id) FILTER (WHERE r_outs = 1)::INTEGER AS max_outs_door
FROM ranked GROUP BY ps
