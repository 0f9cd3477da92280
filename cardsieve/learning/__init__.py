"""Feature engineering, feature statistics and models trained on the labelled history."""
