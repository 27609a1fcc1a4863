"""Sources: the message log, archive files, text and delimited files, and the document store."""
