"""Pure DataFrame -> DataFrame operators of the back office."""
