"""Models trained on posts, profiles and mentions."""
