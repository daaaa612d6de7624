SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(*) AS records
FROM topic_records GROUP BY topic, "partition"
