{universe}
SELECT client_id, in_label, NOT in_trx AS no_trx, NOT in_geo AS no_geo, NOT in_dialog AS no_dialog,
       ((NOT in_trx)::INT + (NOT in_geo)::INT + (NOT in_dialog)::INT)::INTEGER AS n_missing
FROM universe
WHERE NOT in_label OR NOT in_trx OR NOT in_geo OR NOT in_dialog
