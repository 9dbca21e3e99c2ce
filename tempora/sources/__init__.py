"""Reading feeds and histories with declared schemas, and writing versioned tables."""
