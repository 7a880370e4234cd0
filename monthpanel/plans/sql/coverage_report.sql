{universe}
SELECT in_label, in_trx, in_geo, in_dialog, in_scoring, buyer, count(*)::BIGINT AS clients
FROM u GROUP BY ALL
