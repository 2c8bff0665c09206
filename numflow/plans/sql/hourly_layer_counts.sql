WITH r AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS d, ingestion_hour AS h, count(*) AS n
  FROM raw_numbers GROUP BY ALL
), q AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS d, ingestion_hour AS h, count(*) AS n
  FROM invalid_numbers GROUP BY ALL
)
SELECT coalesce(r.d, q.d) AS ingestion_date,
       coalesce(r.h, q.h) AS ingestion_hour,
       coalesce(r.n, 0) AS raw_rows,
       coalesce(q.n, 0) AS quarantine_rows,
       coalesce(q.n, 0) / (coalesce(r.n, 0) + coalesce(q.n, 0)) AS reject_share
FROM r FULL OUTER JOIN q ON r.d = q.d AND r.h = q.h
