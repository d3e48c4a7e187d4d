"""Readers and writers for the data lake layers."""
