"""DataFrame transformations. Order-dependent operators remain parallel on hot keys."""
