-- The rewritten topic reads back with exactly the same rows.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM messages
