"""Models trained on the clean trips."""
