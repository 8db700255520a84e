"""Analytics operators: DataFrame transformations, with one module per domain."""
