-- Per door the most events in [t, t + 60 s) for the time t of any of its events.
WITH spans AS (
    SELECT door_id, event_time,
           count(*) OVER w AS n,
           count(*) FILTER (WHERE event_type = 'in') OVER w AS n_in,
           count(*) FILTER (WHERE event_type = 'out') OVER w AS n_out
    FROM (SELECT door_id, event_type, event_time, epoch_us(event_time) AS t FROM door_events)
    WINDOW w AS (PARTITION BY door_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
)
SELECT door_id, event_time AS start_time, n::BIGINT AS count, n_in::BIGINT AS in_count, n_out::BIGINT AS out_count
FROM spans QUALIFY row_number() OVER (PARTITION BY door_id ORDER BY n DESC, event_time) = 1
