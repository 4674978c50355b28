"""Fitted models: price indexes, missing value imputation, segmentation and feature bundles."""
