-- Document id: the part of the path after its last '/'.
SELECT file_id, path, regexp_extract(path, '[^/]*$') AS doc_id FROM pdf_files
