"""DataFrame transformations that are independent of the manifest and do not modify tables."""
