"""DataFrame -> DataFrame transforms: the master build and everything over it."""
