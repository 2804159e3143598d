SELECT campaign_id, folder, len(numbers)::INT AS field_count,
    numbers[3] AS iops, numbers[4] AS throughput, numbers[5] AS blocksize,
    numbers[6] AS read_pct, numbers[7] AS resp_time, numbers[8] AS read_resp,
    numbers[9] AS write_resp, numbers[10] AS read_max, numbers[11] AS write_max,
    numbers[12] AS resp_stddev, numbers[13] AS queue_depth, numbers[14] AS cpu_sys_u,
    numbers[15] AS cpu_sys,
    coalesce(numbers[3] > 0, false) AS succeeded
FROM (
    SELECT *,
        string_split(regexp_replace(coalesce(file_text, ''), '\n$', ''), E'\n')[-1] AS line,
        [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(f AS DOUBLE)) THEN f::DOUBLE END
            FOR f IN regexp_extract_all(line, '[^ \t\r]+')] AS numbers
    FROM report_files WHERE file_name = 'totals.html'
)
