-- Records, payload bytes and distinct producer keys per topic partition and hour of producer time.
SELECT topic, "partition",
       to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) // 1000000) AS bucket_start,
       count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS payload_bytes,
       count(DISTINCT key) AS producer_keys
FROM messages
GROUP BY ALL
