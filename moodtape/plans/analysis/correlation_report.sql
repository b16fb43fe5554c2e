-- uses: daily_features, aligned_correlations
SELECT * FROM aligned_correlations
