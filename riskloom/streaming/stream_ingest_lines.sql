SELECT * FROM ${line_numbers}
