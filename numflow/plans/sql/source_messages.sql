-- Every delivered record of the topic, all seven source columns unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM messages WHERE topic = 'numbers-in'
