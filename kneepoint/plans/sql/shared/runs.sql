-- Every run once.
SELECT DISTINCT ON (run_id) * FROM run_results
