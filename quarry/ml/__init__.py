"""Model training: the distributed median tree, bagging, MLlib model wrappers and evaluation."""
