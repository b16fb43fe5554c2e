"""Models: one small forest per daily series, or one pooled model across all assets."""
