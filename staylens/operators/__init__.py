"""DataFrame-to-DataFrame operators over stay extracts."""
