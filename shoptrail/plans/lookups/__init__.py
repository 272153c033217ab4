"""Build, load, join and repair the price, sex and location lookup tables."""
