"""Column functions: payload decoding, text cleaning and shapes, times."""
