-- uses: folder_names, csv_rows
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, row_no,
    nullif(cells[list_position(header, 'target_iops')], '') AS target_iops,
    nullif(cells[list_position(header, 'timestamp')], '') AS stamp,
    r.* EXCLUDE (campaign_id, folder, file_name, row_no, header, cells, numbers)
FROM csv_rows r JOIN folder_names USING (folder)
WHERE file_name = 'results.csv' AND is_scenario AND archive_no IS NULL
