-- Files directly inside /corpus/theses/2020 whose name ends in .pdf in any case, by path.
SELECT path, size_bytes, modified_at FROM pdf_files
WHERE starts_with(path, '/corpus/theses/2020/')
  AND length(path) > length('/corpus/theses/2020/')
  AND position('/' IN substr(path, length('/corpus/theses/2020/') + 1)) = 0
  AND lower(path) LIKE '%.pdf'
ORDER BY path
