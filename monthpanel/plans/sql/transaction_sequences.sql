WITH codes AS (
  SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) AS code
  FROM (
  SELECT 'event_type' AS name, event_type::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'event_subtype' AS name, event_subtype::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'currency' AS name, currency::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type11' AS name, src_type11::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type12' AS name, src_type12::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'dst_type11' AS name, dst_type11::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'dst_type12' AS name, dst_type12::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type21' AS name, src_type21::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type22' AS name, src_type22::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type31' AS name, src_type31::DOUBLE AS value FROM bank_trx
  UNION ALL SELECT 'src_type32' AS name, src_type32::DOUBLE AS value FROM bank_trx) WHERE value IS NOT NULL GROUP BY name, value),
keys AS (
  SELECT client_id, mon AS report_next_end FROM train_targets UNION SELECT client_id, mon FROM test_targets
  UNION SELECT client_id, last_day(date_trunc('month', max(mon)) + INTERVAL 1 MONTH) FROM test_targets GROUP BY client_id),
coded AS (
  SELECT x.client_id, x.event_time,
         coalesce(event_type_.code, 0)::INTEGER AS event_type,
         coalesce(event_subtype_.code, 0)::INTEGER AS event_subtype,
         coalesce(currency_.code, 0)::INTEGER AS currency,
         coalesce(src_type11_.code, 0)::INTEGER AS src_type11,
         coalesce(src_type12_.code, 0)::INTEGER AS src_type12,
         coalesce(dst_type11_.code, 0)::INTEGER AS dst_type11,
         coalesce(dst_type12_.code, 0)::INTEGER AS dst_type12,
         coalesce(src_type21_.code, 0)::INTEGER AS src_type21,
         coalesce(src_type22_.code, 0)::INTEGER AS src_type22,
         coalesce(src_type31_.code, 0)::INTEGER AS src_type31,
         coalesce(src_type32_.code, 0)::INTEGER AS src_type32,
         CASE WHEN x.amount IS NULL OR isnan(x.amount) THEN 0 ELSE x.amount * cumulative_inflation *
              CASE WHEN x.currency = 11 THEN 1 WHEN x.currency IN (1, 14) THEN 70 ELSE 20 END END::DOUBLE AS amount
  FROM bank_trx x JOIN price_index p ON p.year = year(x.event_time) AND p.month = month(x.event_time)
  LEFT JOIN codes event_type_ ON event_type_.name = 'event_type' AND event_type_.value = x.event_type
  LEFT JOIN codes event_subtype_ ON event_subtype_.name = 'event_subtype' AND event_subtype_.value = x.event_subtype
  LEFT JOIN codes currency_ ON currency_.name = 'currency' AND currency_.value = x.currency
  LEFT JOIN codes src_type11_ ON src_type11_.name = 'src_type11' AND src_type11_.value = x.src_type11
  LEFT JOIN codes src_type12_ ON src_type12_.name = 'src_type12' AND src_type12_.value = x.src_type12
  LEFT JOIN codes dst_type11_ ON dst_type11_.name = 'dst_type11' AND dst_type11_.value = x.dst_type11
  LEFT JOIN codes dst_type12_ ON dst_type12_.name = 'dst_type12' AND dst_type12_.value = x.dst_type12
  LEFT JOIN codes src_type21_ ON src_type21_.name = 'src_type21' AND src_type21_.value = x.src_type21
  LEFT JOIN codes src_type22_ ON src_type22_.name = 'src_type22' AND src_type22_.value = x.src_type22
  LEFT JOIN codes src_type31_ ON src_type31_.name = 'src_type31' AND src_type31_.value = x.src_type31
  LEFT JOIN codes src_type32_ ON src_type32_.name = 'src_type32' AND src_type32_.value = x.src_type32)
SELECT client_id, report_next_end,
       list(event_time ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS event_time,
       list(event_type ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS event_type,
       list(event_subtype ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS event_subtype,
       list(currency ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS currency,
       list(src_type11 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type11,
       list(src_type12 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type12,
       list(dst_type11 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS dst_type11,
       list(dst_type12 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS dst_type12,
       list(src_type21 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type21,
       list(src_type22 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type22,
       list(src_type31 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type31,
       list(src_type32 ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS src_type32,
       list(amount ORDER BY event_time, event_type, event_subtype, currency, src_type11, src_type12, dst_type11, dst_type12, src_type21, src_type22, src_type31, src_type32, amount) AS amount
FROM keys JOIN coded USING (client_id) WHERE event_time < date_trunc('month', report_next_end)
GROUP BY client_id, report_next_end
