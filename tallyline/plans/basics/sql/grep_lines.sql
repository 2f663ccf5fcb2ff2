SELECT file_id, line_no, line FROM text_lines WHERE contains(line, 'Company')
