"""Spark ML models trained on telemetry. Predictive models are evaluated on a time-based holdout."""
