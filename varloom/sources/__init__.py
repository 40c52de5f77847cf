"""I/O for text files, collections, stores and the shared workspace."""
