"""Inputs: table readers, page planning, landed-page validation and parsing,
the fetch transport, and the JDBC connector."""
