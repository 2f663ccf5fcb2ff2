SELECT line FROM winery_lines WHERE contains(line, 'California')
