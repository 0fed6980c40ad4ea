"""Writers for lake datasets, CSV logs, catalog tables and the warehouse."""
