-- Runs of 10 or more consecutive events of a door in one direction.
WITH turns AS (
    SELECT door_id, event_type, event_time,
           (event_type <> lag(event_type) OVER (PARTITION BY door_id ORDER BY event_time, event_type))::INT AS turned
    FROM door_events
), numbered AS (
    -- The range frame gives equal events the same number.
    SELECT *, sum(coalesce(turned, 0)) OVER (PARTITION BY door_id ORDER BY event_time, event_type RANGE UNBOUNDED PRECEDING) AS run
    FROM turns
)
SELECT door_id, event_type, min(event_time) AS start_time, max(event_time) AS end_time, count(*)::BIGINT AS events
FROM numbered GROUP BY door_id, event_type, run HAVING count(*) >= 10
