-- Ten nearest tokens by raw cosine; tokens listed twice, empty and all-zero vectors left out;
-- candidates of equal length only, self excluded; ties by neighbor ascending.
WITH vocab AS (
  SELECT token, any_value(vec) AS vec FROM token_vectors GROUP BY token
  HAVING count(*) = 1 AND len(any_value(vec)) > 0 AND list_bool_or(list_transform(any_value(vec), lambda x: x <> 0))
),
pairs AS (
  SELECT a.token, b.token AS neighbor, (list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(a.vec, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(b.vec, lambda x: x::DOUBLE * x::DOUBLE))))) AS cosine
  FROM vocab a JOIN vocab b ON len(a.vec) = len(b.vec) AND a.token <> b.token
), ranked AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY cosine DESC, neighbor) AS rank FROM pairs)
SELECT token, rank::INTEGER AS rank, neighbor, cosine FROM ranked WHERE rank <= 10
