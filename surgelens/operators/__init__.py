"""DataFrame operators: profiling, cleaning, analyses and measures."""
