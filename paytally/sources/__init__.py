"""Table I/O: schemas, input readers, the transactional table store and scratch storage."""
