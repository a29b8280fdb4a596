"""Prediction and scoring models trained on historical ledger data."""
