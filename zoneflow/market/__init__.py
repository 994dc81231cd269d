"""Market reports over the formatted tables: price levels, trends, spreads, maps and income."""
