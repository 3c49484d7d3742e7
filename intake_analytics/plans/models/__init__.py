"""Machine learning jobs: imputation, segmentation, forecasting and recommendations."""
