-- One row per record id of the door topic; copies of a record are identical.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM door_records
