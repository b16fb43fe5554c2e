"""Persistent tables that are updated incrementally by batch loads and streams."""
