"""DataFrame-in, DataFrame-out operators over the order model."""
