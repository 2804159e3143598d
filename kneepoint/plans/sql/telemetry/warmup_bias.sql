-- uses: parse_latency_samples
WITH warmups AS (
    SELECT campaign_id, folder, min(logged_at + to_seconds(test_warmup)) AS steady_from
    FROM latency_log_lines JOIN campaigns USING (campaign_id) GROUP BY ALL
)
SELECT campaign_id, folder,
    count(*) FILTER (storage_latency > 0 AND logged_at < steady_from) AS warmup_samples,
    count(*) FILTER (storage_latency > 0 AND logged_at >= steady_from) AS steady_samples,
    avg(storage_latency) FILTER (storage_latency > 0 AND logged_at < steady_from) AS warmup_latency,
    avg(storage_latency) FILTER (storage_latency > 0 AND logged_at >= steady_from)
        AS steady_latency,
    avg(storage_latency) FILTER (storage_latency > 0) AS overall_latency,
    overall_latency / steady_latency AS bias_ratio
FROM parse_latency_samples JOIN warmups USING (campaign_id, folder)
GROUP BY campaign_id, folder
