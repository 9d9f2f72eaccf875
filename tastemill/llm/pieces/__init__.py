"""SentencePiece encoding and decoding implemented in NumPy."""
