"""Column expressions. None depends on the session's time zone or ANSI mode."""
