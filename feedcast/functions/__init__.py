"""Column expressions: message decoding, calendar features, bands, display."""
