"""Forest cover: profiling a wide table of land cells and classifying them into eight cover types."""
