-- Each line of a price file that has a valid date.
-- uses: unquoted_file_lines
WITH picked AS (
    SELECT file_name,
        cells[coalesce(
            list_position(header, 'Date'),
            if(header[1] IN ('', 'Unnamed: 0'), 1, NULL),
            list_position(header, 'index')
        )] AS written,
        [if(isfinite(x), x, NULL) FOR x IN [
            try_cast(cells[list_position(header, name)] AS DOUBLE)
            FOR name IN ['Close', 'High', 'Low', 'Open', 'Volume']
        ]] AS v
    FROM unquoted_file_lines
    WHERE ends_with(file_name, '_prices.csv')
)
SELECT file_name, upper(file_name[:-12]) AS asset,
    make_timestamp(epoch_us(
        try_cast(written || substr(' 00:00:00+00:00', length(written) - 9) AS TIMESTAMPTZ)
    ))::DATE AS date,
    v[1] AS close, v[2] AS high, v[3] AS low, v[4] AS open,
    if(v[5] = floor(v[5]), try_cast(v[5] AS BIGINT), NULL) AS volume
FROM picked
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d([+-]\d\d:\d\d)?)?')
    AND date IS NOT NULL
