"""Search over document chunks and retrieval-based answering of support questions."""
