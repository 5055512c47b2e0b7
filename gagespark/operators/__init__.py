"""DataFrame transformations that implement the steps of a study."""
