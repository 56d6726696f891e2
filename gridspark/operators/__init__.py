"""DataFrame-in, DataFrame-out operators on gridded data."""
