SELECT line FROM text_lines
