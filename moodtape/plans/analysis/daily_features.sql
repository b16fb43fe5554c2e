-- uses: merge_periods as moods, asset_bars as bars, aligned_days
SELECT * FROM aligned_days
