"""DataFrame -> DataFrame steps, usable on batch and streaming frames alike."""
