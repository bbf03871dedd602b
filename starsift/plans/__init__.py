"""Query plan patterns that scale to large, skewed tables and tolerate executor loss."""
