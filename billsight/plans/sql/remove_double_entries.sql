-- One row per record: rows equal in all but activity_id are merged.
SELECT min(activity_id) AS activity_id, * EXCLUDE (activity_id), count(*) AS copies
FROM field_activities GROUP BY ALL
