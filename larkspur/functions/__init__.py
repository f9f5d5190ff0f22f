"""Column expressions. A null operand or a zero divisor returns null, never an error or infinity."""
