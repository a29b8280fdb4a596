"""Corporate group hierarchies and deduplication of partner records."""
