"""Dashboard datasets and question answering over them."""
