"""Analytics for goods and store pages and their navigation graph."""
