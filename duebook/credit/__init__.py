"""Credit control and treasury: collections, vendor payments and cash forecasts."""
