"""Column expressions that run entirely in the JVM and also work on streaming DataFrames."""
