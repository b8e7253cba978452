"""Soft-sensor analytics for belt separators on Apache Spark.

The library turns a wide, dirty historian export of separator telemetry into
clean operating runs, aligns the frequent sensor readings with rare lab
samples, finds each sensor's best delay and averaging window, and fits,
tunes and applies partial least squares and tree models.  Every step is a
DataFrame-in, DataFrame-out function so that it runs distributed; only
metadata and model summaries whose size does not grow with the data reach
the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "ml", "streaming"]
