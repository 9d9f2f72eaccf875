"""Rating prediction, movie recommendation and model evaluation."""
