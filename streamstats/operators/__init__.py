"""DataFrame-to-DataFrame operators over record frames and landed tables."""
