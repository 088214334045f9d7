"""Reusable column expressions: the single source of truth for business rules shared across analyses."""
