-- The current run folders.
-- uses: folder_names
SELECT * EXCLUDE (archive_no, is_scenario,
    is_run) FROM folder_names WHERE is_run AND archive_no IS NULL
