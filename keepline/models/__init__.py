"""Feature encoding, training with MLlib, and scoring and explaining the saved tree model."""
