"""Period-end entries: intercompany eliminations, currency revaluation and cash-basis accounting."""
