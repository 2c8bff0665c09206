-- Records and rejected records per producer key under the ingest rule.
WITH typed AS (
  SELECT decode(key, 'replace') AS producer_key,
         CASE WHEN regexp_matches(decode(value, 'replace'), '^[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*$')
              THEN TRY_CAST(regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 1) || '0' ||
                            regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 2) AS INTEGER)
         END AS number
  FROM messages
)
SELECT producer_key, count(*) AS records, count(*) - count(number) AS rejected,
       (count(*) - count(number)) / count(*) AS reject_share
FROM typed
GROUP BY producer_key
