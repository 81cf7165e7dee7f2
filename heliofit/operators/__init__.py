"""DataFrame transformations and the fitted statistics they use."""
