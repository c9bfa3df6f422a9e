"""Sources: the message log (as a table or a stream), files, inline rows and JDBC."""
