-- uses: node_stat_means
WITH cells AS (
    SELECT campaign_id, folder, node || '_' || counter AS column_name, cell_value
    FROM node_stat_means UNPIVOT INCLUDE NULLS (cell_value FOR counter IN (
        COLUMNS(* EXCLUDE (campaign_id, folder, node, samples, active_samples))))
)
SELECT * FROM (
    SELECT DISTINCT campaign_id, folder,
        unnest((SELECT list(DISTINCT column_name) FROM cells)) AS column_name
    FROM node_stat_means
)
LEFT JOIN cells USING (campaign_id, folder, column_name)
