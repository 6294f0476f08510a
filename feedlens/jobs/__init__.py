"""Job entry points that take input and output paths. Each is exposed through the CLI."""
