SELECT DISTINCT client_id, try_strptime(trim(report_next_end), '%Y-%m-%d')::DATE AS report_next_end, split
FROM holdout_pairs
WHERE regexp_full_match(trim(report_next_end), '\d{4}-\d{2}-\d{2}')
  AND try_strptime(trim(report_next_end), '%Y-%m-%d') IS NOT NULL
