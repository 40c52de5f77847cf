SELECT * FROM variant_cells
