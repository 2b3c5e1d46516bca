"""Data quality audits for records that the load and the models would silently drop or hide."""
