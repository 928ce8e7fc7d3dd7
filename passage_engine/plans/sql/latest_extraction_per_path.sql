-- Per path, the extraction with the greatest extracted_at, ties to the greatest extract_id.
SELECT path, extract_id, text, n_pages, extracted_at, n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, extract_id DESC) AS rn,
         count(*) OVER (PARTITION BY path)::BIGINT AS n_versions
  FROM extracted_texts
) WHERE rn = 1
