"""DataFrame-to-DataFrame transformations. None of them modifies a stage or a table."""
