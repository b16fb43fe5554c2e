-- uses: post_features, aligned_correlations
SELECT * FROM aligned_correlations
