{labels}
SELECT a.client_id, a.mon,
  {prebuy}
FROM flags a LEFT JOIN flags b ON a.client_id = b.client_id AND b.mon < a.mon
GROUP BY a.client_id, a.mon
