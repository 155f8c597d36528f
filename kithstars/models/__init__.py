"""Models trained on the friend graph and reviews."""
