WITH c AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS ingestion_date,
         invalid_number, count(*) AS occurrences
  FROM invalid_numbers GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date
                               ORDER BY occurrences DESC, invalid_number COLLATE "C" ASC NULLS LAST) AS rank
  FROM c
)
SELECT ingestion_date, CAST(rank AS INTEGER) AS rank, invalid_number, occurrences
FROM ranked WHERE rank <= 10
