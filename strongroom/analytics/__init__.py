"""Analytics on current payments by account, user and district."""
