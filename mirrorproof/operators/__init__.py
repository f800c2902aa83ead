"""DataFrame transformations on cell tables. None of them writes a table."""
