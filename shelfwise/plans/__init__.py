"""The jobs and reports, each a DataFrame plan with a ``run_<name>(spark, source_dir)``
entry point."""
