SELECT t.*,
  CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN NULL
       ELSE t.amount * (CASE WHEN t.currency = 11 THEN 1.0 WHEN t.currency IN (1, 14) THEN 70.0 ELSE 20.0 END)
            * p.cumulative_inflation END AS normal_amount
FROM bank_trx t
JOIN price_index p ON p.year = year(t.event_time) AND p.month = month(t.event_time)
