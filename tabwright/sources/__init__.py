"""Sources: typed CSV folders with quarantine, HTML tables, XLSX sheets, grids."""
