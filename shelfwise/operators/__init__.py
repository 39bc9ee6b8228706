"""DataFrame-to-DataFrame operators over the shop's tables."""
