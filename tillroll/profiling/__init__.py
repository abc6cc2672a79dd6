"""Data profiling for raw tables before cleaning."""
