"""Batch jobs that transform data between storage layers. Rerunning a job never creates duplicate rows."""
