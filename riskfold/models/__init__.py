"""The classifiers, their preprocessing recipes and the cross-validation protocol."""
