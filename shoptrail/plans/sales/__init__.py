"""Price, revenue and market basket analysis."""
