"""Management control: variances, revenue, allocation and planning."""
