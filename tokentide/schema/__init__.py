"""Event and table schemas, declared once and never inferred."""
