"""Dashboard reports that read only the requested daily partitions from the stored layers."""
