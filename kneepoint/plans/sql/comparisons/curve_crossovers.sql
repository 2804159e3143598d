-- uses: accepted_entries, knots
WITH sides AS (
    SELECT comparison_id, slot, k.*, k.campaign_id = baseline_id AS is_baseline
    FROM accepted_entries e JOIN knots k ON k.campaign_id IN (e.campaign_id, e.baseline_id)
    WHERE e.campaign_id <> baseline_id
),
loads AS (
    SELECT DISTINCT comparison_id, slot, dedup_ratio, compression_ratio, scenario,
        x AS iops FROM sides
),
differences AS (
    SELECT comparison_id, slot, dedup_ratio, compression_ratio, scenario, iops,
        sum(coalesce(y + (y1 - y) * (iops - x) / (x1 - x), y)
            * CASE WHEN is_baseline THEN -1 ELSE 1 END) AS exact
    FROM loads JOIN sides USING (comparison_id, slot, dedup_ratio, compression_ratio, scenario)
    WHERE iops = x OR (iops > x AND iops < x1)
    GROUP BY ALL
    HAVING count(*) = 2
),
line AS (
    SELECT *, lag(iops) OVER along AS x0, lag(resp_time) OVER along AS y0
    FROM (SELECT *, CASE WHEN abs(exact) < 1e-9 THEN 0 ELSE exact END AS resp_time FROM differences)
    WINDOW along AS (
        PARTITION BY comparison_id, slot, dedup_ratio, compression_ratio, scenario ORDER BY iops)
)
SELECT comparison_id, slot, dedup_ratio, compression_ratio, scenario,
    min(iops) AS overlap_from,
    max(iops) AS overlap_to,
    count(*) FILTER (sign(y0) <> sign(resp_time)) AS crossings,
    min(CASE WHEN sign(y0) <> sign(resp_time)
        THEN x0 - y0 * (iops - x0) / (resp_time - y0) END) AS first_crossing_iops,
    sign(first(resp_time ORDER BY iops))::INT AS start_sign
FROM line
GROUP BY ALL
HAVING count(*) > 1
