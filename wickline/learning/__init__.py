"""Next-bar models: labels, folds, input preparation, fitting, metrics and scoring."""
