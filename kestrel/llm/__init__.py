"""Operators for preparing language-model training data: search, mixing, fingerprints, sharding,
scoring, de-duplication, tokenizing, secret scans and toxicity."""
