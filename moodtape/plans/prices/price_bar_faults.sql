-- uses: current_bars
SELECT ticker, date, 'missing_value' AS fault FROM current_bars
WHERE close IS NULL OR high IS NULL OR low IS NULL OR open IS NULL OR volume IS NULL
UNION ALL
SELECT ticker, date, 'not_positive' FROM current_bars
WHERE close <= 0 OR high <= 0 OR low <= 0 OR open <= 0
UNION ALL
SELECT ticker, date, 'bad_range' FROM current_bars
WHERE high < low OR high < open OR high < close OR low > open OR low > close
UNION ALL
SELECT ticker, date, 'jump' FROM current_bars
WHERE close > 0
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY close > 2 * lag(close) OVER w OR close < lag(close) OVER w / 2
