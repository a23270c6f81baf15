SELECT * EXCLUDE (file_name, line_no, delivered_on, month_start) FROM sales
