"""Readers of the landed inputs: tables, delivered CSV files, registry pages, rate documents."""
