SELECT class AS key, sepal_width AS value FROM flower_measurements
