"""Analyses as DataFrame transformations, grouped by subject, each alongside its plain SQL equivalent."""
