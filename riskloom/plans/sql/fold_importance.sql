WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS {held_out}
SELECT * FROM {importances}
