-- Stored counts plus the counts of the door events archive.
WITH merged AS (
    SELECT "window", door_id, sum(count) AS count,
           CASE WHEN bool_or(in_count IS NULL) THEN NULL ELSE sum(in_count) END AS in_count,
           CASE WHEN bool_or(out_count IS NULL) THEN NULL ELSE sum(out_count) END AS out_count
    FROM (SELECT DISTINCT * FROM partial_counts)
    GROUP BY "window", door_id
),
door_counts AS (
    SELECT t - (((t % 10000000) + 10000000) % 10000000) AS ps, door_id,
           count(*) AS n,
           count(*) FILTER (WHERE event_type = 'in') AS n_in,
           count(*) FILTER (WHERE event_type = 'out') AS n_out
    FROM (SELECT door_id, event_type, epoch_us(event_time) AS t FROM door_events)
    GROUP BY 1, 2
),
parts AS (
    SELECT "window", door_id, count, in_count, out_count FROM merged
    UNION ALL
    SELECT {'start': to_timestamp(ps / 1000000), 'end': to_timestamp((ps + 10000000) / 1000000)},
           door_id, n, n_in, n_out
    FROM door_counts
)
SELECT "window", door_id, sum(count)::BIGINT AS count,
       (CASE WHEN bool_or(in_count IS NULL) THEN NULL ELSE sum(in_count) END)::BIGINT AS in_count,
       (CASE WHEN bool_or(out_count IS NULL) THEN NULL ELSE sum(out_count) END)::BIGINT AS out_count
FROM parts GROUP BY "window", door_id
