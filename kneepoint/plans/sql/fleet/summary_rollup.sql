-- uses: peaks, scenarios
SELECT (grouping(s.random_sequential) + grouping(s.block_size_kb))::INT AS rollup_level,
    coalesce(s.random_sequential, 'all') AS random_sequential,
    coalesce(s.block_size_kb, -1) AS block_size_kb,
    count(*) AS curves,
    count(DISTINCT campaign_id) AS campaigns,
    avg(iops) AS mean_max_iops,
    max(iops) AS best_max_iops,
    avg(resp_time) AS mean_latency_at_max,
    max(throughput) AS best_throughput
FROM peaks JOIN scenarios s USING (scenario)
GROUP BY ROLLUP (s.random_sequential, s.block_size_kb)
HAVING count(*) > 0
