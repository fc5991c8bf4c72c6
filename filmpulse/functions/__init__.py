"""Column expressions that type the raw text of the study; see ``columns``."""
