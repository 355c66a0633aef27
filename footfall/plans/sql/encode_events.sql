-- Door events as message key and compact JSON value, time in whole epoch milliseconds.
SELECT door_id::VARCHAR AS key,
       json_object('doorId', door_id, 'eventType', event_type, 'timestamp', epoch_us(event_time) // 1000)::VARCHAR AS value
FROM door_events
