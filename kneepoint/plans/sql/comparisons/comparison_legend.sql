SELECT comparison_id, slot, entry_no, accepted, campaign_id, legend,
    CASE WHEN accepted THEN legend || ' cutoff' END AS cutoff_legend,
    CASE WHEN accepted
        THEN coalesce(color, ['blue', 'red', 'green', 'gold', 'purple'][entry_no % 5 + 1]) END
            AS color
FROM (
    SELECT *,
        (row_number() OVER (request ORDER BY slot) - 1)::INT AS entry_no,
        least(count(campaign_id) OVER request, count(legend) OVER request)
            = count(*) OVER request AS accepted
    FROM comparison_entries
    WINDOW request AS (PARTITION BY comparison_id)
)
