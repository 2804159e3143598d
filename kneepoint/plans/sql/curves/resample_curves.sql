-- uses: knots
WITH grid AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, grid_no::INT AS grid_no,
        CASE WHEN grid_no = 99 THEN hi ELSE lo + grid_no * (hi - lo) / 99 END AS iops
    FROM (SELECT *, unnest(range(100)) AS grid_no FROM knots WHERE x = lo AND lo < hi)
)
SELECT grid.*, coalesce(y + (y1 - y) * (iops - x) / (x1 - x), y) AS resp_time
FROM grid JOIN knots USING (campaign_id, dedup_ratio, compression_ratio, scenario)
WHERE x <= iops AND (x1 IS NULL OR iops < x1)
