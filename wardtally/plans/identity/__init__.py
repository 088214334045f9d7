"""Duplicate detection and identity resolution for patient records."""
