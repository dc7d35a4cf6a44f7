"""Promotion analytics on Spark: receipt and loyalty exports to day metrics and reports.

See ``tillroll.jobs`` for one entry point per report query and the README for
how the pieces fit together.
"""
