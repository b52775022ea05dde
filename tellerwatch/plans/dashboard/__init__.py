"""Dashboard KPIs computed from the stored metrics."""
