"""Column expressions: canonical values, fingerprints and legacy SQL dialect helpers."""
