"""Feed-agnostic ``DataFrame -> DataFrame`` operators."""
