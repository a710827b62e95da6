"""Plans: multi-step analyses built from the operators (chart resolution, batched
chart data, dashboards, reports)."""
