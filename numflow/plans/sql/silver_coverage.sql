-- Raw rows of each hour against the silver rows spelled from them.
WITH both_layers AS (
  SELECT CAST(ingestion_ts AS DATE) AS ingestion_date, ingestion_hour, 1 AS is_raw, NULL AS run FROM raw_numbers
  UNION ALL
  SELECT ingestion_date, ingestion_hour, 0, transformation_ts FROM silver_numbers
),
counted AS (
  SELECT ingestion_date, ingestion_hour, CAST(sum(is_raw) AS BIGINT) AS raw_rows,
         CAST(count(*) - sum(is_raw) AS BIGINT) AS silver_rows, count(DISTINCT run) AS runs
  FROM both_layers GROUP BY ALL
)
SELECT *,
       CASE WHEN silver_rows = 0 THEN 'missed' WHEN silver_rows < raw_rows THEN 'partial'
            WHEN silver_rows = raw_rows THEN 'complete' ELSE 'excess' END AS state
FROM counted
