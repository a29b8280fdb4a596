"""Intermediate tables of the aging reports, for tracing the lineage of a reported figure."""
