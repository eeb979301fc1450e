"""Warehouse build plans: which models to publish, in what order, and which checks must pass first."""
