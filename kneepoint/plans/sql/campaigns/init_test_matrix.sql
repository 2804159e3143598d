WITH listed AS (
    SELECT campaign_id, scenario, [place] AS place
    FROM campaigns, unnest(scenario_list) WITH ORDINALITY s(scenario, place)
    UNION ALL
    SELECT campaign_id, format('{}-bs{}k-read{}', access, size, share), [a, b, r]
    FROM campaigns,
        unnest(['rand', 'seq']) WITH ORDINALITY x(access, a),
        unnest(CASE access WHEN 'rand' THEN random_block_sizes ELSE sequential_block_sizes END)
            WITH ORDINALITY y(size, b),
        unnest(read_ratios) WITH ORDINALITY z(share, r)
    WHERE len(scenario_list) = 0
),
named AS (
    SELECT *, regexp_extract(
        scenario, '^(rand|seq)-bs(0|[1-9][0-9]{0,8})k-read(0|[1-9][0-9]{0,8})$', ['a', 'b', 'r'])
            AS parts
    FROM listed
)
SELECT campaign_id,
    row_number() OVER (PARTITION BY campaign_id ORDER BY d, c, place)::INT AS item_no,
    dedup_ratio, compression_ratio, scenario,
    nullif(parts.a, '') AS random_sequential,
    try_cast(parts.b AS INT) AS block_size_kb,
    try_cast(parts.r AS INT) AS read_ratio,
    row_number() OVER (PARTITION BY campaign_id, d, c ORDER BY place) = 1 AS rebuild
FROM campaigns JOIN named USING (campaign_id),
    unnest(dedup_ratios) WITH ORDINALITY x(dedup_ratio, d),
    unnest(compression_ratios) WITH ORDINALITY y(compression_ratio, c)
