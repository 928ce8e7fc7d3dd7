-- Trimmed query text (NULL when blank), effective k and validity of each logged request.
WITH t AS (
  SELECT *, regexp_replace(query_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS q FROM query_log
)
SELECT query_id,
       CASE WHEN length(q) > 0 THEN q END AS query,
       greatest(coalesce(CASE WHEN regexp_full_match(k_arg, '[+-]?[0-9]+') THEN TRY_CAST(k_arg AS INTEGER) END, 10),
                1)::INTEGER AS k,
       coalesce(length(q) > 0, false) AS valid,
       index_dir, asked_at
FROM t
