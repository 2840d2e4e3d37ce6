-- One row per manifest entry and key column.
SELECT bronze_table,
    CAST(generate_subscripts(string_split(primary_keys, ','), 1) AS INTEGER) AS key_no,
    trim(unnest(string_split(primary_keys, ','))) AS key_column,
    'bronze.' || bronze_table AS bronze_name,
    coalesce(target_table, 'silver.' || bronze_table) AS silver_name,
    read_path, file_type, load_strategy, sheet_name
FROM load_manifest
