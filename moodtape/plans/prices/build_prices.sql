-- uses: asset_bars
SELECT asset, date, close, high, low, open, volume
FROM asset_bars
WHERE date >= DATE '2024-08-01' AND date < DATE '2025-04-11'
