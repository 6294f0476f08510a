"""DataFrame transformations for analyzing posts and accounts."""
