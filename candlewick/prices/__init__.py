"""DataFrame transformations for daily price bars."""
