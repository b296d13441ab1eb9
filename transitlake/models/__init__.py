"""Models trained on the delay logs."""
