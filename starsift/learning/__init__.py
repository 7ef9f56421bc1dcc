"""Models trained on the stored reviews and scores."""
