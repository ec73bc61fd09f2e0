"""Jobs composed from the operators: the model, the import, year replacement, exports."""
