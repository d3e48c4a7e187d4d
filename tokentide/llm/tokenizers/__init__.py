"""Exact, vectorised implementations of public BPE tokenizers."""
