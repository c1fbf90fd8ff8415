"""Column functions: cashtags, tokens, padding, date parsing and safe arithmetic."""
