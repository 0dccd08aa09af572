"""Column expressions for dirty strings, timestamps and time zones. All use Spark built-ins and never raise."""
