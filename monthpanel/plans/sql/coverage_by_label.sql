{universe},
lab AS (SELECT universe.*, bought.* EXCLUDE (client_id) FROM universe JOIN bought USING (client_id) WHERE in_label),
cohort AS (
  SELECT 'no_trx' AS cohort, * FROM lab WHERE NOT in_trx
  UNION ALL SELECT 'no_geo', * FROM lab WHERE NOT in_geo
  UNION ALL SELECT 'no_dialog', * FROM lab WHERE NOT in_dialog
  UNION ALL SELECT 'no_activity', * FROM lab WHERE NOT in_trx AND NOT in_geo AND NOT in_dialog
),
cohorts AS (SELECT unnest(['no_trx', 'no_geo', 'no_dialog', 'no_activity']) AS cohort),
labels AS (SELECT unnest(['target_1', 'target_2', 'target_3', 'target_4', 'is_target']) AS label)
SELECT c.cohort, l.label,
  (SELECT count(*) FROM cohort x WHERE x.cohort = c.cohort)::BIGINT AS clients,
  (SELECT count(*) FROM cohort x WHERE x.cohort = c.cohort AND
     CASE l.label WHEN 'target_1' THEN b1 WHEN 'target_2' THEN b2 WHEN 'target_3' THEN b3
                  WHEN 'target_4' THEN b4 ELSE b END)::BIGINT AS buyers,
  (SELECT count(*) FROM cohort x WHERE x.cohort = c.cohort AND NOT
     CASE l.label WHEN 'target_1' THEN b1 WHEN 'target_2' THEN b2 WHEN 'target_3' THEN b3
                  WHEN 'target_4' THEN b4 ELSE b END)::BIGINT AS non_buyers
FROM cohorts c, labels l
