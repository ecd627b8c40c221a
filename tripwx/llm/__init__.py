"""Operators that prepare text corpora, web pages and embeddings for model training."""
