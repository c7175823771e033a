"""Models trained on a document collection: centroids, mixtures, topics and word vectors."""
