"""I/O for landing files, stage outputs, the warehouse and a relational database."""
