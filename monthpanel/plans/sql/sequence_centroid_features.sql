{vectors},
{centroid_body}
SELECT kind, client_id, report_next_end,
  {cos_cols},
  {contrasts}
FROM w
