"""DataFrame operators: response parsing, artist lookups, staging, merges and checks."""
