"""Column expressions for tokenization, stemming, wildcard matching and strict JSON parsing."""
