"""Column expressions shared by the operators: date parsing, exact money,
period numbering and the movement-label rules."""
