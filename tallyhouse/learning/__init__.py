"""Models trained on the facts and sensor readings. Predictive models train on pre-cutoff data."""
