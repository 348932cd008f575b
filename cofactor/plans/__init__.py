"""Whole jobs of ``(spark, tables_dir)``, the training loop, incremental upserts and reference SQL."""
