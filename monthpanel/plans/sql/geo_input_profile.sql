SELECT (SELECT count(*) FROM geo_events)::BIGINT AS n_rows,
       (SELECT count(DISTINCT client_id) FROM geo_events)::BIGINT AS n_clients,
       (SELECT min(event_time) FROM geo_events) AS first_time,
       (SELECT max(event_time) FROM geo_events) AS last_time,
       (SELECT median(c)::DOUBLE FROM (SELECT count(DISTINCT geohash_6) AS c FROM geo_events GROUP BY client_id)) AS median_cells_per_client,
       (SELECT median(c)::DOUBLE FROM (SELECT count(*) AS c FROM geo_events WHERE geohash_6 IS NOT NULL GROUP BY geohash_6)) AS median_visits_per_cell
