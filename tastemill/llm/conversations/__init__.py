"""Detect defects in chat transcripts and find the minimum-cost edits that make them well formed."""
