"""Column -> Column expressions: numbers, dates, text decoding and reference prices."""
