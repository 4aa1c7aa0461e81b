"""Data quality audits covering ingested data, rejected trips and issues that row-level rules cannot detect."""
