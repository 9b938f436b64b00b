"""Column expressions and table transformations: calendars, derived columns, seeded draws."""
