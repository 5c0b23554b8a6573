"""Predicting whether an offering will list at a gain: features, training, scoring and evaluation."""
