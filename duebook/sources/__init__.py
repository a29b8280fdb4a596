"""Readers for ledger data and writers for job output tables."""
