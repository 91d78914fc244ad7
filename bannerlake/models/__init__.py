"""Models for prediction, segmentation, forecasting, attribution and budget optimisation."""
