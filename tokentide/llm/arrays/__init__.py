"""Vectorized NumPy primitives for batches of text, and helpers for running them in Spark."""
