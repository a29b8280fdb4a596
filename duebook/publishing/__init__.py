"""Ingestion and validation of the books, and durable publishing of reports."""
