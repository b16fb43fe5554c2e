-- uses: price_file_lines
SELECT * EXCLUDE (file_name) FROM price_file_lines
