"""Column expressions for post text, date strings, delimited fields and lexicon matching."""
