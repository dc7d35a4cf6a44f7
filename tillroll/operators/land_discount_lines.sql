SELECT * FROM discount_lines
