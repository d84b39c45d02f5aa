"""DataFrame operators over parsed archive records and typed tweet tables."""
