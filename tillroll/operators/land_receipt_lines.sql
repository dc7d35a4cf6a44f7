SELECT * FROM receipt_lines
