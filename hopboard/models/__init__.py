"""Jobs that train models on the view log: forecasting, recommendations and segmentation."""
