"""Audit controls that validate the ledger data behind the aging reports."""
