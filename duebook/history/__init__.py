"""Historical balances and trends, which the standard reports cannot show."""
