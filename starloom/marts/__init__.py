"""DataFrame transformations that build the dimension and fact tables from staged rows, with no I/O."""
