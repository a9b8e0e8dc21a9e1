"""Build monthly, product and demand plans from yearly targets and historical sales."""
