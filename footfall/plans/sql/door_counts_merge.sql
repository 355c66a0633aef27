-- Stored partial counts folded into one row per pane and door; a null part keeps the sum null.
WITH merged AS (
    SELECT "window", door_id, sum(count) AS count,
           CASE WHEN bool_or(in_count IS NULL) THEN NULL ELSE sum(in_count) END AS in_count,
           CASE WHEN bool_or(out_count IS NULL) THEN NULL ELSE sum(out_count) END AS out_count
    FROM (SELECT DISTINCT * FROM partial_counts)
    GROUP BY "window", door_id
)
SELECT "window", door_id, count::BIGINT AS count, in_count::BIGINT AS in_count, out_count::BIGINT AS out_count
FROM merged
