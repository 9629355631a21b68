"""DataFrame-to-DataFrame operators for retention analytics."""
