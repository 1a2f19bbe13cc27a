"""Column functions: text keys, number and date parsing, display formats."""
