-- The cells of each line below a header, for files that use no quotes.
SELECT file_name, string_split(lines[1], ',') AS header,
    string_split(unnest(lines[2:]), ',') AS cells, unnest(range(1, len(lines))) AS line_number
FROM (SELECT file_name, regexp_split_to_array(file_text, '\r?\n') AS lines FROM csv_files)
