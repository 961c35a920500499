"""Statistical models for prediction, forecasting, segmentation and scoring."""
