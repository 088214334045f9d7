"""Analyses that flag claims for review."""
