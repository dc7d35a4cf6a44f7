"""Operators for preparing large text corpora: archiving pages, counting tokens, finding
copies and benchmark passages, scoring toxicity, language and likelihood, and encoding.

Each module holds one operator; :mod:`tillroll.llm.jobs` applies them to a folder of tables.
"""
