{universe},
member AS (
  SELECT client_id, 'label' AS name FROM u WHERE in_label
  UNION ALL SELECT client_id, 'trx' FROM u WHERE in_trx
  UNION ALL SELECT client_id, 'geo' FROM u WHERE in_geo
  UNION ALL SELECT client_id, 'dialog' FROM u WHERE in_dialog
  UNION ALL SELECT client_id, 'scoring' FROM u WHERE in_scoring
  UNION ALL SELECT client_id, 'buyer' FROM u WHERE in_label AND buyer
  UNION ALL SELECT client_id, 'non_buyer' FROM u WHERE in_label AND NOT buyer
),
names AS (SELECT DISTINCT unnest(['label', 'trx', 'geo', 'dialog', 'scoring', 'buyer', 'non_buyer']) AS name)
SELECT a.name AS set_a, b.name AS set_b,
       (SELECT count(*) FROM member x JOIN member y ON x.client_id = y.client_id
        WHERE x.name = a.name AND y.name = b.name)::BIGINT AS clients
FROM names a, names b
