"""DataFrame operators shared by the plans. All remain parallel under key skew."""
