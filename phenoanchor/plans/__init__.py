"""Job plans: the whole phenotyping run and one runnable job per query."""
