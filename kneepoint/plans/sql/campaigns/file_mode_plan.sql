WITH files AS (
    SELECT campaign_id, [
        [trim(cell, E' \t\r') FOR cell IN string_split(line, ',')]
        FOR line IN string_split(regexp_replace(file_text, '^\x{FEFF}', ''), E'\n')
        IF trim(line, E' \t\r') <> ''] AS lines
    FROM pattern_files
),
checked AS (
    SELECT campaign_id, row_no::INT AS row_no,
        lines[row_no + 1][list_position(lines[1], 'dedup_ratio')] AS d,
        lines[row_no + 1][list_position(lines[1], 'compression_ratio')] AS c,
        lines[row_no + 1][list_position(lines[1], 'iops')] AS i,
        replace(lines[row_no + 1][list_position(lines[1], 'scenario')], '_', '-') AS s,
        coalesce(regexp_full_match(
            d || ',' || c || ',' || i || ',' || s,
            '([0-9]{1,9},){3}(rand|seq)-bs(0|[1-9][0-9]{0,8})k-read(0|[1-9][0-9]{0,8})'), false)
                AS is_valid
    FROM (SELECT *, unnest(range(1, len(lines))) AS row_no FROM files)
),
valid AS (
    SELECT campaign_id, row_no, d::INT AS dedup_ratio, c::INT AS compression_ratio, s AS scenario,
        CASE WHEN i::INT = 0 THEN 'max' ELSE i::INT::VARCHAR END AS target_iops,
        [d::INT, c::INT] IS DISTINCT FROM
            lag([d::INT, c::INT]) OVER (PARTITION BY campaign_id ORDER BY row_no) AS rebuild
    FROM checked WHERE is_valid
)
SELECT * EXCLUDE (d, c, i, s) FROM checked LEFT JOIN valid USING (campaign_id, row_no)
