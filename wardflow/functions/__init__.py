"""Column expressions: periods, measures, CSV text, HTML links and URLs."""
