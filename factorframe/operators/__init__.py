"""DataFrame-to-DataFrame operators on ratings and factor vectors."""
