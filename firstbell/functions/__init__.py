"""Column expressions. Invalid input returns null instead of raising, whether or not ANSI mode is enabled."""
