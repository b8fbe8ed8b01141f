"""Prediction, imputation and clustering models, with evaluation on held-out films."""
