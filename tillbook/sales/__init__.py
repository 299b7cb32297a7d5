"""Reports, audits and forecasts over the sales star schema."""
