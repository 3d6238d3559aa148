"""Machine learning models built on the k-core features of vertices."""
