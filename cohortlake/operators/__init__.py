"""Reusable DataFrame operators: gap-free numbering, role stacking, first-by-order, id lists, transitive closure."""
