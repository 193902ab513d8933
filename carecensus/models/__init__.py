"""Models trained on the registry: imputation, risk, segmentation, itemsets and forecasting."""
