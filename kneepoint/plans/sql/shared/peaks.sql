-- Each curve's point with the highest load, the earliest on ties.
-- uses: points
SELECT * FROM points
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario
    ORDER BY iops DESC, started_at, run_id) = 1
