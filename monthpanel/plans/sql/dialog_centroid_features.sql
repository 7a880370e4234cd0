{vectors},
{centroid_body}
SELECT client_id, report_next_end,
  {cos_cols},
  {contrasts}
FROM w
