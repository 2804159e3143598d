-- The well-formed scenarios of the ledger, with their parts.
SELECT DISTINCT
    scenario,
    split_part(scenario, '-', 1) AS random_sequential,
    regexp_extract(scenario, 'bs([0-9]+)', 1)::INT AS block_size_kb,
    regexp_extract(scenario, 'read([0-9]+)', 1)::INT AS read_ratio
FROM run_results
WHERE regexp_full_match(scenario, '(rand|seq)-bs(0|[1-9][0-9]{0,8})k-read(0|[1-9][0-9]{0,8})')
