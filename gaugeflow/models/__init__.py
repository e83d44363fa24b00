"""Models trained on the readings. All are deterministic: the same input gives the same result."""
