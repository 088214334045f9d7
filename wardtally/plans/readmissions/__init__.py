"""Readmissions and other post-admission outcomes."""
