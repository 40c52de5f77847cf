-- The lines of flat tables that have as many fields as their header has dot-free names.
SELECT l.*, string_split(l.line, chr(9)) AS field,
       string_split(replace(h.line, '.', ''), chr(9)) AS names
FROM extract_lines l JOIN extract_lines h ON h.file_path = l.file_path AND h.line_no = 1
WHERE l.line_no > 1 AND len(field) = len(names)
