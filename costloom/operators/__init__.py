"""DataFrame transformations. They write nothing except intermediate results to scratch storage."""
