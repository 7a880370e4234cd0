WITH med AS (
  SELECT date_trunc('month', event_time) AS m, median(amount) AS med
  FROM bank_trx WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY 1
)
SELECT t.client_id, t.event_time, t.amount,
       CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN med.med ELSE t.amount END AS amount_filled
FROM bank_trx t LEFT JOIN med ON med.m = date_trunc('month', t.event_time)
