"""Wide-table plans and runnable jobs built from the operators."""
