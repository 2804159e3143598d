-- uses: run_folders, result_rows
WITH files AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS files_total
    FROM result_rows JOIN run_folders USING (folder)
)
SELECT campaign_id, column_name, files_total, count(*) AS files_with_column,
    count(numbers[list_position(header, column_name)]) AS files_with_number,
    min(numbers[list_position(header, column_name)]) AS min_value,
    max(numbers[list_position(header, column_name)]) AS max_value
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM files)
WHERE column_name <> ''
GROUP BY ALL
