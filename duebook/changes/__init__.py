"""Incremental updates of stored lines and summaries from the change data capture (CDC) feed."""
