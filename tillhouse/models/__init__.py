"""Bronze, silver and gold table models, each defined as a function of its upstream tables."""
