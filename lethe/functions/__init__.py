"""Column-level building blocks: random draws, the type maskers, entry-date parsing, the
SQL masker functions and the vectorized text masker."""
