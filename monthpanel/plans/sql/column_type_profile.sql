WITH long AS (
  SELECT 'amount' AS column_name, amount AS v, true AS is_float FROM bank_trx
  UNION ALL SELECT 'event_type', event_type, false FROM bank_trx
  UNION ALL SELECT 'event_subtype', event_subtype, false FROM bank_trx
  UNION ALL SELECT 'currency', currency, true FROM bank_trx
  UNION ALL SELECT 'src_type11', src_type11, false FROM bank_trx
  UNION ALL SELECT 'src_type12', src_type12, false FROM bank_trx
  UNION ALL SELECT 'dst_type11', dst_type11, false FROM bank_trx
  UNION ALL SELECT 'dst_type12', dst_type12, false FROM bank_trx
  UNION ALL SELECT 'src_type21', src_type21, false FROM bank_trx
  UNION ALL SELECT 'src_type22', src_type22, false FROM bank_trx
  UNION ALL SELECT 'src_type31', src_type31, false FROM bank_trx
  UNION ALL SELECT 'src_type32', src_type32, false FROM bank_trx
),
p AS (
  SELECT column_name,
    min(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS min_value,
    max(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS max_value,
    count(*) FILTER (WHERE v IS NULL OR isnan(v))::BIGINT AS null_count,
    coalesce(bool_and(v = floor(v)) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)), true) AS all_whole
  FROM long GROUP BY column_name
)
SELECT column_name, min_value, max_value, null_count, all_whole,
  CASE WHEN min_value IS NULL THEN 'byte'
       WHEN NOT all_whole THEN 'float'
       WHEN least(min_value, CASE WHEN null_count > 0 THEN 0 ELSE min_value END) >= -128
        AND greatest(max_value, CASE WHEN null_count > 0 THEN 0 ELSE max_value END) <= 127 THEN 'byte'
       WHEN least(min_value, CASE WHEN null_count > 0 THEN 0 ELSE min_value END) >= -32768
        AND greatest(max_value, CASE WHEN null_count > 0 THEN 0 ELSE max_value END) <= 32767 THEN 'short'
       WHEN least(min_value, CASE WHEN null_count > 0 THEN 0 ELSE min_value END) >= -2147483648
        AND greatest(max_value, CASE WHEN null_count > 0 THEN 0 ELSE max_value END) <= 2147483647 THEN 'int'
       ELSE 'long' END AS narrow_type
FROM p
