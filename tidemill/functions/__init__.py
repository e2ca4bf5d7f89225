"""Column expressions: envelope parsing, route keys, name checks, JSON kinds and
typing against table specs.  All are built-in Spark expressions, evaluated in
the JVM inside whole-stage code generation; none calls back into Python."""
