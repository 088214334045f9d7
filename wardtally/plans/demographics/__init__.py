"""Cost and care analyses by patient demographics."""
