"""DataFrame operators: entries, models, snapshots, the objective, updates, matrices, corpora, neighbours, diagnostics."""
