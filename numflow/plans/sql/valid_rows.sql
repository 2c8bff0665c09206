-- Accepted payloads with their value: trim codes 0-32 and 127, one sign, digits with an optional
-- fraction ('.' alone is 0), integer part within 32 bits.
WITH typed AS (
  SELECT decode(value, 'replace') AS value,
         regexp_matches(decode(value, 'replace'), '^[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*$') AS shaped,
         regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 1) AS sign,
         regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 2) AS digits
  FROM messages
)
SELECT value, TRY_CAST(sign || '0' || digits AS INTEGER) AS number
FROM typed
WHERE shaped AND TRY_CAST(sign || '0' || digits AS INTEGER) IS NOT NULL
