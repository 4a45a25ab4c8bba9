"""Models trained on reviews: rating predictions, recommendations, segments, topics and related words."""
