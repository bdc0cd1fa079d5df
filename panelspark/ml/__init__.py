"""ML components: feature preparation, cross-validation, estimators, explainability, clustering."""
