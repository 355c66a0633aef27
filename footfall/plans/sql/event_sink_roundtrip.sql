-- Door events as they come back from the event sink: times truncated to whole milliseconds.
SELECT door_id, event_type, date_trunc('millisecond', event_time) AS event_time
FROM door_events
