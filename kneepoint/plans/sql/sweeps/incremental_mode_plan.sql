WITH sweeps AS (
    SELECT campaign_id, sweep_id,
        last(iops ORDER BY started_at, run_id) FILTER (target_iops = 'max') AS max_iops,
        list(target_iops) AS targets,
        list(target_iops) FILTER (iops > 0) AS successes
    FROM run_results WHERE test_mode = 'inc' GROUP BY ALL
),
steps AS (
    SELECT *, unnest(generate_series(
        inc_iops_start, (floor(max_iops / inc_iops_step)::BIGINT + 2) * inc_iops_step, inc_iops_step
    )) AS target
    FROM sweeps JOIN campaigns USING (campaign_id)
    WHERE max_iops > 0 AND inc_iops_start > 0 AND inc_iops_step > 0
)
SELECT campaign_id, sweep_id,
    ((target - inc_iops_start) // inc_iops_step + 1)::INT AS step_no,
    target,
    list_contains(targets, target::VARCHAR) AS attempted,
    list_contains(successes, target::VARCHAR) AS measured
FROM steps
