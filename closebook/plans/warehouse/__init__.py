"""Star schema warehouse: marts, data tests, dashboard exports and the build pipeline."""
