"""The bipartite collaboration graph of actors and repositories."""
