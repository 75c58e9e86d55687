"""Readers and writers: terminal extracts, CSV files, workbooks, databases
and the versioned warehouse the jobs publish to."""
