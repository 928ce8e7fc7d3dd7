-- Token counts over the current extraction of every path; ids by count desc, then token.
WITH cur AS (
  SELECT text FROM (
    SELECT text, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, extract_id DESC) AS rn
    FROM extracted_texts) WHERE rn = 1
), c AS (
  SELECT lower(tok) AS token, count(*)::BIGINT AS count
  FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tok FROM cur WHERE text IS NOT NULL)
  GROUP BY 1
)
SELECT token, (row_number() OVER (ORDER BY count DESC, token) - 1)::BIGINT AS token_id, count FROM c
