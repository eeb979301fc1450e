"""Declarative data-quality checks, and audits that explain row count and revenue discrepancies."""
