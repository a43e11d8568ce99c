"""Column functions: text tests and tokens, JSON decoding, label and score shaping."""
