-- uses: cutoffs, scenarios
SELECT campaign_id, dedup_ratio, compression_ratio, random_sequential, block_size_kb, cutoff_ms,
    max(cutoff_iops) FILTER (read_ratio = 100) AS read_100,
    max(cutoff_iops) FILTER (read_ratio = 70) AS read_70,
    max(cutoff_iops) FILTER (read_ratio = 50) AS read_50,
    max(cutoff_iops) FILTER (read_ratio = 30) AS read_30,
    max(cutoff_iops) FILTER (read_ratio = 0) AS read_0,
    count(*) AS curves,
    min(cutoff_iops) AS lowest_cutoff
FROM cutoffs JOIN scenarios USING (scenario)
GROUP BY ALL
