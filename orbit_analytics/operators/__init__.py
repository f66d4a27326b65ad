"""Table operators: pairing, residuals, quality presets, bands, statistics."""
