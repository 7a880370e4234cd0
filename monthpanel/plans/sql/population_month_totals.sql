{labels}
SELECT mon,
  {totals}
FROM flags GROUP BY mon
