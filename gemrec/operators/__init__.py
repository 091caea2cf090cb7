"""DataFrame -> DataFrame building blocks: interactions, features, similarity,
collaborative filtering, id dictionaries and data profiles."""
