-- uses: market_features, aligned_correlations
SELECT * FROM aligned_correlations
