-- uses: parse_latency_samples
SELECT campaign_id, folder,
    count(*) AS samples,
    count(*) FILTER (storage_latency IS DISTINCT FROM 0) AS active_samples,
    avg(COLUMNS(* EXCLUDE (campaign_id, folder, file_name, line_no, logged_at, policy_name)))
        FILTER (storage_latency IS DISTINCT FROM 0)
FROM parse_latency_samples
GROUP BY campaign_id, folder
