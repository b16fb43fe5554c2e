-- The current bars of each asset's ticker.
-- uses: current_bars
SELECT asset, current_bars.* FROM assets JOIN current_bars USING (ticker)
