-- The assembled runs, with the number of node means that each has.
-- uses: assemble_run_results
SELECT assemble_run_results.*, CASE WHEN node_count > 0 THEN means END AS node_values
FROM assemble_run_results
LEFT JOIN (
    SELECT campaign_id, folder, count(*) AS means
    FROM (UNPIVOT node_stat_means
        ON COLUMNS(* EXCLUDE (campaign_id, folder, node, samples, active_samples)))
    GROUP BY ALL
) USING (campaign_id, folder)
