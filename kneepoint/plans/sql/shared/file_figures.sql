-- Every CSV data line with what its storage-side columns come to.
-- uses: csv_rows
SELECT * EXCLUDE (header, cells, numbers),
    numbers[list_position(header, 'storage_latency')] AS storage_latency,
    list_avg([numbers[list_position(header, name)] FOR name IN list_distinct(header)
        IF regexp_full_match(name, '(?i)[0-9]+_cpu')]) AS mean_cpu,
    list_count([numbers[list_position(header, name)] FOR name IN list_distinct(header)
        IF regexp_full_match(name, '(?s)[0-9]+_.+')]) AS node_values
FROM csv_rows
