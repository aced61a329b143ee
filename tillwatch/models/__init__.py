"""Models trained on the transaction table."""
