"""Cash application: match unapplied receipts to open debts."""
