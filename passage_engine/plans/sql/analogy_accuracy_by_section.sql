-- Questions, covered, correct and accuracy per section and over all questions (section NULL).
WITH vocab AS (
  SELECT token, any_value(vec) AS vec FROM token_vectors GROUP BY token
  HAVING count(*) = 1 AND len(any_value(vec)) > 0 AND list_bool_or(list_transform(any_value(vec), lambda x: x <> 0))
),
qa AS (
  SELECT q.question_id, q.section, lower(regexp_replace(q.a, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS ta, lower(regexp_replace(q.b, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tb,
         lower(regexp_replace(q.c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tc, lower(regexp_replace(q.expected, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS te,
         a.vec AS va, b.vec AS vb, c.vec AS vc
  FROM analogy_questions q
  LEFT JOIN vocab a ON a.token = lower(regexp_replace(q.a, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  LEFT JOIN vocab b ON b.token = lower(regexp_replace(q.b, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  LEFT JOIN vocab c ON c.token = lower(regexp_replace(q.c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
), cov AS (
  SELECT *, coalesce(len(va) = len(vb) AND len(vb) = len(vc), false) AS covered FROM qa
), tgt AS (
  SELECT question_id, ta, tb, tc,
         list_transform(list_zip(va, vb, vc), lambda p: p[2]::DOUBLE - p[1]::DOUBLE + p[3]::DOUBLE) AS target
  FROM cov WHERE covered
), cand AS (
  SELECT t.question_id, v.token,
         list_sum(list_transform(list_zip(t.target, v.vec), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(t.target, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(v.vec, lambda x: x::DOUBLE * x::DOUBLE)))) AS cosine
  FROM tgt t JOIN vocab v ON len(v.vec) = len(t.target) AND v.token NOT IN (t.ta, t.tb, t.tc)
), best AS (
  SELECT question_id, token AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC NULLS LAST, token) AS rn FROM cand)
  WHERE rn = 1
), ev AS (
  SELECT c.question_id, c.section, c.covered, CASE WHEN c.covered THEN b.predicted END AS predicted,
         CASE WHEN c.covered THEN coalesce(b.predicted = c.te, false) END AS correct
  FROM cov c LEFT JOIN best b USING (question_id)
)
SELECT section, count(*)::BIGINT AS questions, count(*) FILTER (WHERE covered)::BIGINT AS covered,
       count(*) FILTER (WHERE correct)::BIGINT AS correct,
       CASE WHEN count(*) FILTER (WHERE covered) > 0
            THEN count(*) FILTER (WHERE correct) / count(*) FILTER (WHERE covered) END AS accuracy
FROM ev GROUP BY ROLLUP (section)
