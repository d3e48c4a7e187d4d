"""DataFrame transformations that build each layer from the previous one, without any I/O."""
