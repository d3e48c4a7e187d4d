"""Tokentide: load, audit and analyse the telemetry of an AI chat product on Spark."""
