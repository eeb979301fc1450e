"""The eleven warehouse models, implemented as DataFrame transformations."""
