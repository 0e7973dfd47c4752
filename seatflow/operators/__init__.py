"""DataFrame operators: loading, cleaning, merging, analytics, quality and pricing."""
