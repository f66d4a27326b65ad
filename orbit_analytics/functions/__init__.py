"""Column-level building blocks: time, element-line decoding, orbit model."""
