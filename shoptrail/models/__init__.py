"""Models trained on the behavior log: scoring, segmentation, recommendation and forecasting."""
