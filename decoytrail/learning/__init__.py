"""Models over nodes and walks: classifiers, embeddings and anomaly scores."""
