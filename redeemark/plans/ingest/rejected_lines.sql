SELECT file_name, line_no, line_text, len(f)::INT AS field_count, reason FROM checked_lines WHERE reason IS NOT NULL
