"""Writers: tab-separated text, bucketed outputs and versioned keyed stores."""
