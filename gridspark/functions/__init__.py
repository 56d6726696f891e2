"""Column-level helpers: time conversions, class recoding and styling, digamma."""
