"""Operators for preparing text corpora: fingerprints, deduplication, mixing, sharding, scoring, encoding."""
