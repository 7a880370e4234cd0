{universe}
SELECT client_id, in_label, in_trx, in_geo, in_dialog, in_scoring FROM universe
