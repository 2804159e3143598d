-- uses: parse_latency_samples
SELECT campaign_id, folder,
    time_bucket(INTERVAL 10 SECONDS, logged_at) - to_seconds(back) AS span_start,
    count(*) AS samples,
    count(*) FILTER (storage_latency > 4) AS slow_samples,
    avg(storage_latency) AS mean_latency,
    max(storage_latency) AS max_latency
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM parse_latency_samples WHERE storage_latency > 0)
GROUP BY ALL
HAVING slow_samples >= 10
