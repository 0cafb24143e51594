"""DataFrame -> DataFrame operators: validation, cleaning, P&L, positions, audits and reports."""
