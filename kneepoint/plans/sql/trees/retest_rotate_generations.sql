-- uses: folder_names
WITH folders AS (
    SELECT campaign_id, array_to_string(string_split(folder, '/')[1:2], '/') AS old_folder,
        archive_no, count(*) AS files
    FROM report_files JOIN folder_names USING (folder) GROUP BY ALL
),
free AS (
    SELECT campaign_id, old_folder, min(n)::INT AS n
    FROM (SELECT *, unnest(range(1, 1000)) AS n FROM folders WHERE archive_no IS NULL) f
    JOIN campaigns USING (campaign_id)
    WHERE merge_mode = 'rename' AND NOT EXISTS (
        SELECT 1 FROM folders taken
        WHERE taken.campaign_id = f.campaign_id
            AND taken.old_folder = format('{}.{:03d}', f.old_folder, f.n))
    GROUP BY ALL
)
SELECT campaign_id, old_folder,
    coalesce(format('{}.{:03d}', old_folder, n), old_folder) AS new_folder,
    n IS NOT NULL AS moved,
    coalesce(n, archive_no, 0) AS generation,
    files
FROM folders LEFT JOIN free USING (campaign_id, old_folder)
