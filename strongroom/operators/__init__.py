"""Generic, skew-resistant DataFrame operators. None sends all rows of a key to a single task."""
