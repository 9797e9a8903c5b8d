"""Price, risk, segmentation, mixture and forecasting models fitted to billing data."""
