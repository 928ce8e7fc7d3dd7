-- Trimmed non-empty lines; every copy of a line seen more than twice removed; order kept.
WITH l AS (
  SELECT extract_id, text,
         list_filter(list_transform(string_split(text, chr(10)),
                                    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda x: length(x) > 0) AS lines
  FROM extracted_texts
)
SELECT extract_id,
       CASE WHEN text IS NOT NULL THEN
         array_to_string(list_filter(lines, lambda x: length(list_filter(lines, lambda y: y = x)) <= 2), chr(10)) END AS text
FROM l
