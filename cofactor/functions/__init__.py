"""Column expressions: vector arithmetic, seeded hash randomness, count weights and word normalisation."""
