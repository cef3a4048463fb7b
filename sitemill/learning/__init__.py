"""Machine learning models for articles and visitors."""
