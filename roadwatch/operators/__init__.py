"""DataFrame operators: filters and projections, trips, count windows and the
skew-safe ordered scans they are built on."""
