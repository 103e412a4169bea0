"""Legacy ERP migration: customer matching, golden records and cleaned sales lines."""
