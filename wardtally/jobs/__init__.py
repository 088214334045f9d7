"""Restartable batch jobs that load, validate and publish tables."""
