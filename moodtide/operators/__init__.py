"""DataFrame-to-DataFrame operators over all assets at once."""
