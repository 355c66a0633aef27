-- Events per door and 10 s pane.
WITH door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
)
SELECT {'start': to_timestamp(ps / 1000000), 'end': to_timestamp((ps + 10000000) / 1000000)} AS window,
       door_id, n::BIGINT AS count, n_in::BIGINT AS in_count, n_out::BIGINT AS out_count
FROM door_counts
