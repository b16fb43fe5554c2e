"""Analysis of the relationship between sentiment and prices, without a fitted model."""
