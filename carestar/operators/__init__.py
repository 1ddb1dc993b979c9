"""Generic DataFrame operators: they know nothing about health records."""
