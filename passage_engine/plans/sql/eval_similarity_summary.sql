-- Pairs, covered pairs, coverage and Spearman correlation (Pearson of average ranks) of cosine with gold.
WITH vocab AS (
  SELECT token, any_value(vec) AS vec FROM token_vectors GROUP BY token
  HAVING count(*) = 1 AND len(any_value(vec)) > 0 AND list_bool_or(list_transform(any_value(vec), lambda x: x <> 0))
),
sp AS (
  SELECT p.pair_id, p.gold, a.vec AS va, b.vec AS vb
  FROM similarity_pairs p
  LEFT JOIN vocab a ON a.token = lower(regexp_replace(p.word1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  LEFT JOIN vocab b ON b.token = lower(regexp_replace(p.word2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
), ev AS (
  SELECT pair_id, coalesce(len(va) = len(vb), false) AS covered,
         CASE WHEN len(va) = len(vb) THEN (list_sum(list_transform(list_zip(va, vb), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(va, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(vb, lambda x: x::DOUBLE * x::DOUBLE))))) END AS cosine, gold
  FROM sp
),
r AS (
  SELECT rank() OVER (ORDER BY cosine) + (count(*) OVER (PARTITION BY cosine) - 1) / 2.0 AS rc,
         rank() OVER (ORDER BY gold) + (count(*) OVER (PARTITION BY gold) - 1) / 2.0 AS rg
  FROM ev WHERE covered AND gold IS NOT NULL
), s AS (
  SELECT CASE WHEN count(*) >= 2 AND stddev_pop(rc) > 0 AND stddev_pop(rg) > 0 THEN corr(rc, rg) END AS spearman FROM r
)
SELECT count(*)::BIGINT AS pairs, count(*) FILTER (WHERE covered)::BIGINT AS covered,
       count(*) FILTER (WHERE covered) / count(*) AS coverage, any_value(s.spearman) AS spearman
FROM ev, s
