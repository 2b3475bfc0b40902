"""Column expressions that derive posting fields (all JVM-side except HTML)."""
