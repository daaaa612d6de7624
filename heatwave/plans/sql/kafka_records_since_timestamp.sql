-- Each partition from its first record stamped at or after 2019-01-17 12:00 UTC.
WITH s AS (SELECT topic, "partition", min("offset") AS start_offset FROM topic_records
           WHERE "timestamp" >= to_timestamp(1547726400) GROUP BY topic, "partition")
SELECT t.topic, t."partition", t."offset", t."timestamp"
FROM topic_records t JOIN s ON t.topic = s.topic AND t."partition" = s."partition"
WHERE t."offset" >= s.start_offset
