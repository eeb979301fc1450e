"""Tillhouse: a Spark sales warehouse for an online shop, from tracking events to reports."""

__version__ = "0.1.0"
