"""Models trained on transaction data, each with its own evaluation on held-out data."""
