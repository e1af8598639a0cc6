SELECT file_name, line_no, field AS bad_field, reason, cell AS bad_text
FROM $line_cells
WHERE reason IS NOT NULL
QUALIFY field_no = min(field_no) OVER (PARTITION BY file_name, line_no)
