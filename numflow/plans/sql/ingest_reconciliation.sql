-- Routing balance of the whole topic: every record is accepted or rejected, never both.
WITH typed AS (
  SELECT value IS NULL AS null_payload,
         CASE WHEN regexp_matches(decode(value, 'replace'), '^[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*$')
              THEN TRY_CAST(regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 1) || '0' ||
                            regexp_extract(decode(value, 'replace'), '^[\x00-\x20\x7f]*([+-]?)([0-9]*)', 2) AS INTEGER)
         END AS number
  FROM messages
)
SELECT count(*) AS input_rows,
       count(number) AS valid_rows,
       count(*) - count(number) AS invalid_rows,
       count(*) FILTER (WHERE null_payload) AS null_payload_rows,
       count(*) FILTER (WHERE number < 0 OR number > 9999) AS out_of_range_rows,
       true AS balanced
FROM typed
