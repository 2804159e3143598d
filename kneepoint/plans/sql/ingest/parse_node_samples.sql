SELECT campaign_id, folder, file_name, line_no, node, logged_at,
    numbers[1] AS cpu, numbers[2] AS nfs, numbers[3] AS cifs, numbers[4] AS http,
    numbers[5] AS storage_iops, numbers[6] AS net_in, numbers[7] AS net_out,
    numbers[8] AS disk_read, numbers[9] AS disk_write, numbers[10] AS tape_read,
    numbers[11] AS tape_write, numbers[13] AS cache_hit, numbers[14] AS cp_time,
    numbers[17] AS disk_util, numbers[18] AS other_ops, numbers[19] AS fcp,
    numbers[20] AS iscsi, numbers[21] AS fcp_in, numbers[22] AS fcp_out,
    numbers[23] AS iscsi_in, numbers[24] AS iscsi_out, numbers[25] AS nvmef,
    numbers[26] AS nvmef_in, numbers[27] AS nvmef_out, numbers[28] AS nvmet,
    numbers[29] AS nvmet_in, numbers[30] AS nvmet_out
FROM (
    SELECT DISTINCT ON (campaign_id, folder, file_name, line_no) *,
        regexp_extract(file_name, '-([0-9]+)_sysstat-x\.log$', 1) AS node,
        [CASE WHEN i IN (1, 13, 14, 17) THEN replace(f, '%', '') ELSE f END
            FOR f, i IN regexp_extract_all(line_text, '[^ \t\r]+')] AS fields,
        [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(f AS DOUBLE)) THEN f::DOUBLE END FOR f IN fields] AS numbers
    FROM node_log_lines WHERE contains(line_text, '%')
)
WHERE node <> ''
