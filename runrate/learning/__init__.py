"""Models trained on order history: lapse risk, next-category recommendations and MRR forecasts."""
