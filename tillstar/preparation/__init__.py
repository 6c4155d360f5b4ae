"""Prepare raw purchase exports for analysis: cleaning, imputation and feature engineering."""
