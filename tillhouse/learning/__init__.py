"""Models trained on sales data: segmentation, forecasting, return risk and promotion uplift."""
