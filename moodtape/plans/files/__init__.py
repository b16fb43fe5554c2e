"""Import and export of a study's CSV directory."""
