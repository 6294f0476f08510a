"""Skew-resistant query patterns and the scratch storage they use."""
