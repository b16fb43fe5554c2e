-- The latest download of each bar, with NaN as null.
SELECT ticker, date,
    if(isnan(close), NULL, close) AS close, if(isnan(high), NULL, high) AS high,
    if(isnan(low), NULL, low) AS low, if(isnan(open), NULL, open) AS open, volume, fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
