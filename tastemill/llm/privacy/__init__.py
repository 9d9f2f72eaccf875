"""PII detection and masking using fixed patterns, plus a trained tagger for what they miss.

Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points.
"""
