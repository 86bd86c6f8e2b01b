"""Planning jobs: sales forecasts, target miss risk, target phasing and product recommendations."""
