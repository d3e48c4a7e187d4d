"""Cost, latency, reliability, user and conversation analytics, implemented as transforms of cleaned events."""
