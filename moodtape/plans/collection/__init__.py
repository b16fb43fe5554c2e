"""Post ingestion and routing to assets."""
