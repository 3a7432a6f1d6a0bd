"""DataFrame -> DataFrame building blocks: audience, activity, text, features, prediction,
clustering, topics, sampling and join helpers."""
