{vectors}
SELECT k.kind, k.client_id, k.report_next_end, l.target_1, l.target_2, l.target_3, l.target_4, l.is_target
FROM (SELECT DISTINCT kind, client_id, report_next_end FROM q) k
JOIN labels l ON l.client_id = k.client_id AND l.mon = k.report_next_end
