"""Column builders: text parsing, grading scales and frame helpers."""
