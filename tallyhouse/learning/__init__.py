"""Models trained on historical sales. Predictive models are evaluated on a holdout year."""
