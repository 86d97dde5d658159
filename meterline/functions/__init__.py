"""Column expressions. Each returns a ``Column`` built from Spark's own functions,
so Catalyst sees through it and whole-stage codegen keeps it JVM-side."""
