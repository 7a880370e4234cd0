{labels},
topics AS (
  SELECT topic, embedding::DOUBLE[] AS v FROM topic_examples JOIN text_vectors USING (text)
  WHERE polarity = 'positive' AND embedding IS NOT NULL),
scored AS (
  SELECT client_id, last_day(date_trunc('month', event_time) + INTERVAL 1 MONTH) AS mon, topic,
         row_number() OVER (PARTITION BY d.id ORDER BY coalesce(
           CASE WHEN list_sum(list_transform(e, lambda x: abs(x))) = 0 OR list_sum(list_transform(v, lambda x: abs(x))) = 0 THEN 0
                ELSE list_cosine_similarity(e, v) END, 0) DESC, topic) AS place
  FROM (SELECT row_number() OVER () AS id, client_id, event_time, embedding::DOUBLE[] AS e
        FROM dialogs WHERE embedding IS NOT NULL) d CROSS JOIN topics),
cases AS (
  SELECT DISTINCT client_id, mon, topic, [target_1, target_2, target_3, target_4, is_target] AS y
  FROM scored JOIN labels USING (client_id, mon) WHERE place = 1),
long AS (
  SELECT topic, unnest(['target_1', 'target_2', 'target_3', 'target_4', 'is_target']) AS label, unnest(y) AS y FROM cases),
base AS (
  SELECT label, avg(y) AS base_rate
  FROM (SELECT unnest(['target_1', 'target_2', 'target_3', 'target_4', 'is_target']) AS label, unnest(y) AS y
        FROM (SELECT DISTINCT client_id, mon, y FROM cases)) GROUP BY label)
SELECT topic, label, count(*)::BIGINT AS clients, sum(y)::BIGINT AS buyers, avg(y) AS rate, base_rate,
       avg(y) / nullif(base_rate, 0) AS lift
FROM long JOIN base USING (label) GROUP BY topic, label, base_rate
