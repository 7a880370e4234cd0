WITH src AS (
  SELECT client_id, 'label' AS s FROM train_targets UNION SELECT client_id, 'label' FROM test_targets
  UNION SELECT client_id, 'trx' FROM bank_trx
  UNION SELECT client_id, 'geo' FROM geo_events
  UNION SELECT client_id, 'dialog' FROM dialogs
  UNION SELECT client_id, 'scoring' FROM test_targets
),
universe AS (
  SELECT client_id,
         bool_or(s = 'label') AS in_label, bool_or(s = 'trx') AS in_trx, bool_or(s = 'geo') AS in_geo,
         bool_or(s = 'dialog') AS in_dialog, bool_or(s = 'scoring') AS in_scoring
  FROM src GROUP BY client_id
),
bought AS (
  SELECT client_id,
         bool_or(target_1 = 1) AS b1, bool_or(target_2 = 1) AS b2,
         bool_or(target_3 = 1) AS b3, bool_or(target_4 = 1) AS b4,
         bool_or(target_1 = 1 OR target_2 = 1 OR target_3 = 1 OR target_4 = 1) AS b
  FROM (SELECT * FROM train_targets UNION ALL SELECT * FROM test_targets) GROUP BY client_id
),
u AS (
  SELECT universe.*, coalesce(bought.b, false) AS buyer FROM universe LEFT JOIN bought USING (client_id)
)
