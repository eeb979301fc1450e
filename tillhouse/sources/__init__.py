"""Raw source schemas and the readers that enforce them."""
