SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS offsets,
       count(*) - count(DISTINCT "offset") AS redelivered
FROM messages
GROUP BY topic, "partition"
