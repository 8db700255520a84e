"""Analytics on the co-appearance graph of heroes."""
