-- Per channel, the silver payments by the days from being made to being loaded.
WITH counts AS (
    SELECT pay_channel,
        CAST(CAST(start_date AT TIME ZONE 'UTC' AS DATE) - CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS INT) AS lag_days,
        count(*) AS n_rows
    FROM silver_payments
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (channel ORDER BY lag_days) / sum(n_rows) OVER channel AS share_loaded
FROM counts
WINDOW channel AS (PARTITION BY pay_channel)
