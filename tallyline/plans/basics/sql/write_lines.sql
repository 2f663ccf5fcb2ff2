SELECT line FROM winery_lines
