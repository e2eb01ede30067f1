"""Customer and product models: identity resolution, segmentation, scoring and forecasting."""
