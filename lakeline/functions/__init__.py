"""Column expressions: parsers, decoders and predicates built from Spark SQL
functions, so they run inside whole-stage codegen with no Python per row."""
