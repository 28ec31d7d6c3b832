"""Column expressions: calendar, price, card, geography, keys and statistics."""
