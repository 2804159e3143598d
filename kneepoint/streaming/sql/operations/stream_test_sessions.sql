-- uses: runs
WITH marked AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY campaign_id ORDER BY started_at)
        > INTERVAL 30 MINUTES AS after_pause
    FROM runs
)
SELECT campaign_id,
    min(started_at) AS session_start,
    max(started_at) AS last_started_at,
    count(*) AS runs,
    count(*) FILTER (iops IS NULL OR iops <= 0) AS failed_runs
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY campaign_id ORDER BY started_at)
        AS pauses
    FROM marked
)
GROUP BY campaign_id, pauses
