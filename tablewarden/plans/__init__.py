"""Shared query plan helpers: lineage truncation, skew-aware joins and running aggregates."""
