-- Every stored row as exported and read back: doc_id, chunk_id, text, vec.
SELECT doc_id, chunk_id, text, vec FROM index_rows
