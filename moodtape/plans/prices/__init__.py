"""Daily price series."""
