"""DataFrame transformations for web sessions. Ids and channels are compared without normalization."""
