"""Scalar and aggregate expressions built entirely from Spark's built-in functions.

The helpers take and return Spark SQL strings, which compose with f-strings, read like the metric's
definition and reach the JVM in a single Py4J call regardless of expression size.
"""
