"""Operators for preparing language-model training text: cleaning, deduplication,
scoring, tokenizing, sharding and vector search over document tables."""
