-- The files that had been sent before, each with its original.
SELECT file_id, read_path, delivery_date,
    first_value(file_id) OVER copies AS first_file_id,
    delivery_date = first_value(delivery_date) OVER copies AS same_delivery
FROM csv_files
WHERE csv_text <> ''
WINDOW copies AS (PARTITION BY read_path, csv_text ORDER BY arrived_at, file_id)
QUALIFY file_id <> first_file_id
