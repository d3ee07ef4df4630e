"""Training-corpus operators: language, quality, duplicates, mixing, packing, formatting and search."""
