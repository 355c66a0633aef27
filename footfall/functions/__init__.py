"""Column-level building blocks: JSON decoding, coercion and wire encoders."""
