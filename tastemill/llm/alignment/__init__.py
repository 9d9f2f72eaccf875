"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer model
distillation or for transferring embeddings to a new vocabulary.

Executors need pandas and the packages `sentencepiece`, `tiktoken` and `tokenizers`.
"""
