"""The product catalogue and relationships between products."""
