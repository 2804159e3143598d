-- uses: accepted_entries, peaks, scenarios
WITH conditions AS (
    SELECT DISTINCT comparison_id, dedup_ratio, compression_ratio, scenario
    FROM accepted_entries JOIN peaks USING (campaign_id) JOIN scenarios USING (scenario)
)
SELECT comparison_id, dedup_ratio, compression_ratio, scenario,
    count(*) AS entries,
    count(run_id) AS entries_present,
    count(*) = count(run_id) AS is_shared,
    coalesce(string_agg(slot, ',' ORDER BY slot) FILTER (run_id IS NULL), '') AS missing_slots
FROM conditions
JOIN accepted_entries USING (comparison_id)
LEFT JOIN peaks USING (campaign_id, dedup_ratio, compression_ratio, scenario)
GROUP BY ALL
