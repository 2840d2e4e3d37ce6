-- The late files of every CSV delivery, and when it was complete.
WITH dated AS (
    SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) - delivery_date AS days_late FROM csv_files
)
SELECT read_path, delivery_date, count(*) AS n_files, count(*) FILTER (days_late > 0) AS n_late,
    max(arrived_at) AS complete_at, CAST(greatest(max(days_late), 0) AS INTEGER) AS days_to_complete
FROM dated
GROUP BY ALL
