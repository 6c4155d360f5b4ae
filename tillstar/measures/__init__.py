"""The dashboard's thirteen measures, evaluated with arbitrary grouping columns and filters."""
