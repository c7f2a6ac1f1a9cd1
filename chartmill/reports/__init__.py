"""Read-only reports over DataFrames that have the same columns as the warehouse tables."""
