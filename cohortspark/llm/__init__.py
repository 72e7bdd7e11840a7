"""Operators that turn raw pages and documents into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a
data directory. Nothing else in the library imports this package.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and text is never truncated.
* Every input row produces an output row, even if its id is null or duplicated. Rows with the same
  id but different text are distinct documents.
* An empty table produces an empty result with the usual schema.
* Extra columns never affect the result. If a passthrough column has the same name as an output
  column, the output column overwrites it.
"""
