"""Models trained on the star schema. Each uses a holdout set for evaluation."""
