"""Clustering, factor analysis and prediction for customers, products and notes. Models are fitted without sampling."""
