-- Whitespace runs (space, tab, LF, VT, FF, CR) to one space, then characters up to U+0020 trimmed.
SELECT extract_id,
       regexp_replace(regexp_replace(text, '[\x20\x09\x0A\x0B\x0C\x0D]+', ' ', 'g'),
                      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM extracted_texts
