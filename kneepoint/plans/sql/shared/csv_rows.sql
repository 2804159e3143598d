-- The data lines of result and curve files, as cells and as numbers, with their metrics by name.
SELECT *,
    numbers[list_position(header, 'iops')] AS iops,
    numbers[list_position(header, 'throughput')] AS throughput,
    numbers[list_position(header, 'blocksize')] AS blocksize,
    numbers[list_position(header, 'read_pct')] AS read_pct,
    numbers[list_position(header, 'resp_time')] AS resp_time,
    numbers[list_position(header, 'read_resp')] AS read_resp,
    numbers[list_position(header, 'write_resp')] AS write_resp,
    numbers[list_position(header, 'read_max')] AS read_max,
    numbers[list_position(header, 'write_max')] AS write_max,
    numbers[list_position(header, 'resp_stddev')] AS resp_stddev,
    numbers[list_position(header, 'queue_depth')] AS queue_depth,
    numbers[list_position(header, 'cpu_sys+u')] AS cpu_sys_u,
    numbers[list_position(header, 'cpu_sys')] AS cpu_sys
FROM (
    SELECT campaign_id, folder, file_name, row_no::INT AS row_no,
        [trim(cell, E' \t\r') FOR cell IN string_split(lines[1], ',')] AS header,
        [trim(cell, E' \t\r') FOR cell IN string_split(lines[row_no + 1], ',')] AS cells,
        [CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN cell::DOUBLE END
            FOR cell IN cells] AS numbers
    FROM (
        SELECT *, unnest(range(1, len(lines))) AS row_no
        FROM (
            SELECT *, [
                line FOR line IN string_split(regexp_replace(file_text, '^\x{FEFF}', ''), E'\n')
                IF trim(line, E' \t\r') <> ''] AS lines
            FROM report_files WHERE file_name IN ('result.csv', 'results.csv')
        )
    )
)
