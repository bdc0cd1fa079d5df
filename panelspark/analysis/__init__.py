"""Analysis jobs for literacy and context features: summaries, correlations and hypothesis tests."""
