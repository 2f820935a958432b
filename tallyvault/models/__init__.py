"""Forecasting, prediction and customer segmentation models trained on the ledger."""
