-- The entries of the comparisons that count, with their number and their baseline.
-- uses: comparison_legend
SELECT *,
    count(*) OVER request AS entries,
    first(campaign_id) OVER (request ORDER BY slot) AS baseline_id
FROM comparison_legend
WHERE accepted
WINDOW request AS (PARTITION BY comparison_id)
