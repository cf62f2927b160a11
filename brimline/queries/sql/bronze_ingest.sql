SELECT d.file_name, d.line_no, d.dataset, h.pieces AS header, d.pieces AS field_values
FROM delivered_lines d LEFT JOIN delivered_lines h ON h.file_name = d.file_name AND h.line_no = 1
WHERE d.line_no > 1 AND d.body <> ''
