"""Column expressions (JVM-side) and small NumPy kernels used inside tasks."""
