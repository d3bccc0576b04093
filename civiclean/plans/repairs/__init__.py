"""Jobs that propose repairs for values that cleaning leaves missing or parses incorrectly."""
