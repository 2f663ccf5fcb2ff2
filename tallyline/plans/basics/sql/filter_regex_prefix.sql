SELECT file_id, line_no, line FROM text_lines WHERE line LIKE 'Company%' OR line LIKE 'Delhi%'
