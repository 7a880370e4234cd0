{labels},
pairs AS (
  SELECT n AS lag, a.target_1 AS a1, a.target_2 AS a2, a.target_3 AS a3, a.target_4 AS a4,
         b.target_1 AS b1, b.target_2 AS b2, b.target_3 AS b3, b.target_4 AS b4
  FROM labels a CROSS JOIN range(1, 12) r(n)
  JOIN labels b ON b.client_id = a.client_id AND b.mon = last_day(date_trunc('month', a.mon) + to_months(n::INTEGER))),
long AS (
  SELECT lag, bought, next_bought, had, took
  FROM (SELECT lag, unnest(['target_1', 'target_2', 'target_3', 'target_4']) AS bought, unnest([a1, a2, a3, a4]) AS had,
               [b1, b2, b3, b4] AS later FROM pairs),
       LATERAL (SELECT unnest(['target_1', 'target_2', 'target_3', 'target_4']) AS next_bought, unnest(later) AS took))
SELECT bought, next_bought, lag::INTEGER AS months_later, sum(had)::BIGINT AS cases, sum(had * took)::BIGINT AS followed,
       sum(had * took) / sum(had) AS rate, avg(took) AS base_rate,
       sum(had * took) / sum(had) / nullif(avg(took), 0) AS lift
FROM long GROUP BY ALL HAVING sum(had) > 0
