"""DataFrame -> DataFrame operators of the stock pipeline."""
