"""Generic DataFrame operators, independent of the trip schema and designed to handle key skew."""
