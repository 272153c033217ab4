"""Dashboard metrics, stored totals and the five dashboard feeds."""
