"""Geographic traffic analysis."""
