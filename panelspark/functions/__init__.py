"""Column expressions: value parsers, labels, arithmetic and tail probabilities."""
