"""DataFrame -> DataFrame operators of the match pipeline."""
