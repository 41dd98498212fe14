"""The sales warehouse: bronze (raw strings), silver (cleaned and typed), gold (star schema)."""
