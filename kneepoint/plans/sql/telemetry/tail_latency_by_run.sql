-- uses: parse_latency_samples
SELECT campaign_id, folder, len(sorted) AS samples,
    sorted[(50 * len(sorted) + 99) // 100] AS p50,
    sorted[(95 * len(sorted) + 99) // 100] AS p95,
    sorted[(99 * len(sorted) + 99) // 100] AS p99,
    sorted[-1] AS worst,
    len([ms FOR ms IN sorted IF ms > 1]) AS over_1ms,
    len([ms FOR ms IN sorted IF ms > 2]) AS over_2ms,
    len([ms FOR ms IN sorted IF ms > 3]) AS over_3ms,
    len([ms FOR ms IN sorted IF ms > 4]) AS over_4ms
FROM (
    SELECT campaign_id, folder, list_sort(list(storage_latency)) AS sorted
    FROM parse_latency_samples WHERE storage_latency > 0 GROUP BY ALL
)
