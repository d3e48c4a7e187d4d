"""Read-only data quality checks for the telemetry."""
