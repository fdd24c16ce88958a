"""Column builders: lenient parsing, text cleaning, categories and geometry."""
