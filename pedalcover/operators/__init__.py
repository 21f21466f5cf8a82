"""DataFrame transformations: distributed primitives and the risk model."""
