"""Low-cost approximate aggregations with known error bounds, using fixed-size sketches."""
