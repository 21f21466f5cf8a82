"""Machine learning alternatives to the pricing formula, and their evaluation on held-out data."""
