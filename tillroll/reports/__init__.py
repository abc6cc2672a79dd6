"""Reporting tables for dashboards and the back office."""
