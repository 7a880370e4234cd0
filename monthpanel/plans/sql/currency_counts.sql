SELECT currency, count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM bank_trx) AS share
FROM bank_trx GROUP BY currency
