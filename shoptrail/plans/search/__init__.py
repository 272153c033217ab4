"""Search keyword and search outcome analytics."""
