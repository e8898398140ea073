"""Column -> Column building blocks: text cleaning, vocabularies, entries, facets."""
