"""Buy-and-hold benchmarks and rule-based backtests."""
