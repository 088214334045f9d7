"""Skew-resistant DataFrame operators that Spark lacks. None requires all rows for a key to fit in one task."""
