"""I/O for zones, catalog tables, versioned tables, file listings and the upstream feed."""
